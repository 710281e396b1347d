"""Streams that only ever append: each row of input is handled once, and nothing written is rewritten.

What has to be remembered lies in the streams' state, which Spark keeps in RocksDB beside the
executors' memory and saves with each checkpoint. The Parquet sinks log which files belong to which
batch, so a batch that is run again after a restart adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dropstat.plans.profiles import flat_profiles
from dropstat.sources.moves import MOVE_LOG_SCHEMA
from dropstat.sources.profiles import PROFILE_RECORD_SCHEMA, is_end_marker
from dropstat.streaming.jobs import PAGES_SCHEMA, file_stream

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROFILE_COLUMNS = ("id", "email", "nat", "name_first", "name_last")


def append(stream: DataFrame, root: str, name: str) -> None:
    """Appends everything the stream has now to the Parquet table ``name`` below ``root``."""
    conf = stream.sparkSession.conf
    before = conf.get(_STATE_STORE)
    conf.set(_STATE_STORE, _ROCKS_DB)  # read when a stream starts
    try:
        query = (
            stream.writeStream.format("parquet").option("path", f"{root}/{name}")
            .option("checkpointLocation", f"{root}/checkpoints/{name}").trigger(availableNow=True).start()
        )
    finally:
        conf.set(_STATE_STORE, before)
    query.awaitTermination()


def distinct_moves(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """The distinct rows of the move log at ``source``, each appended when it first arrives, however late."""
    append(file_stream(spark, source, MOVE_LOG_SCHEMA, files_per_trigger).dropDuplicates(), root, "moves")
    return spark.read.schema(MOVE_LOG_SCHEMA).parquet(f"{root}/moves")


def _lowest_end(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emits a shard's end page when it is first known, and again if a lower one arrives."""
    lowest = min(int(batch["page"].min()) for batch in batches)
    if not state.exists or lowest < state.get[0]:
        state.update((lowest,))
        yield pd.DataFrame({"shard": [key[0]], "end_page": [lowest]})


class ProfileStream:
    """The profile dimension from pages in the order in which they are fetched.

    The records of every page are appended once. A shard's end page is kept in state and appended when
    it changes. A shard counts as soon as its end and all pages before it have arrived; pages above the
    end never do.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def run(self, source: str, files_per_trigger: int | None = None) -> None:
        """Takes in the pages that have arrived at ``source`` since the last run."""
        pages = file_stream(self.spark, source, PAGES_SCHEMA, files_per_trigger)
        parsed = pages.select("shard", "page", F.from_json("body", T.ArrayType(PROFILE_RECORD_SCHEMA)).alias("records"))
        records = parsed.select("shard", "page", F.col("records").isNotNull().alias("readable"), F.explode_outer("records").alias("record"))
        kept = ("shard", "page", "readable")
        rows = flat_profiles(records.withColumn("listed", F.col("record").isNotNull()), keep=(*kept, "listed"))
        append(rows.select(*kept, "listed", *PROFILE_COLUMNS), self.root, "records")
        ends = pages.where(is_end_marker("body")).select("shard", "page").groupBy("shard").applyInPandasWithState(
            _lowest_end, "shard long, end_page int", "end_page int", "append", GroupStateTimeout.NoTimeout
        )
        append(ends, self.root, "ends")

    def _shards(self) -> DataFrame:
        """``end_page`` of each shard, null while unknown, and whether the shard is ``complete``."""
        ends = self.spark.read.schema("shard long, end_page int").parquet(f"{self.root}/ends").groupBy("shard").agg(F.min("end_page").alias("end_page"))
        pages = self._records().select("shard", "page").distinct().join(ends, "shard", "left")
        before_end = F.count(F.when(F.col("page") < F.col("end_page"), 1))
        return pages.groupBy("shard", "end_page").agg(F.coalesce(before_end == F.col("end_page"), F.lit(False)).alias("complete"))

    def _records(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/records")

    def profiles(self) -> DataFrame:
        """The records of all complete shards, repeats included. An unreadable page fails it by name."""
        message = F.format_string("profile listing of shard %d is unusable: page %d can't be parsed", "shard", "page")
        # one condition, which needs the shard's end, so that no page is judged before the join
        counts = F.when(F.col("page") >= F.col("end_page"), False).when(F.col("readable"), F.col("listed")).otherwise(F.raise_error(message).cast("boolean"))
        return self._records().join(self._shards().where("complete"), "shard").where(counts).select(*PROFILE_COLUMNS)

    def pending(self) -> DataFrame:
        """The shards whose end or an earlier page is still to come, with the end as far as it is known."""
        return self._shards().where("not complete").select("shard", "end_page")
