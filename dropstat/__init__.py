"""dropstat: batch and streaming analytics for logs of a two-player column-drop game.

The package turns raw move logs, landed CSV move files and paged player-profile listings
into a per-player-per-game fact table and a flat profile dimension, stores both as
versioned ORC tables and derives reports from them. Every job is a composition of
DataFrame operations, so Spark plans, partitions and shuffles the work.
"""

__all__ = ["config"]
