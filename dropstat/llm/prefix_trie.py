"""A trie of conversations: every sequence of first turns that conversations share, with its statistics.

A conversation's turns become columns, ``WIDTH`` at a time, and one ROLLUP over these columns
aggregates all prefixes at once. A longer conversation continues in further rows of the same columns;
such a row starts with the key of the prefix before it, so that it only meets rows that continue the
same prefix. Any length therefore takes the same number of jobs.

Each prefix belongs to its smallest conversation. Along one conversation, the prefixes that belong to
others come first, and its own follow from the depth where it branches off. This depth makes the
totals of whole subtrees sums over conversations, so they come from a second ROLLUP.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropstat.config import shared_root

#: Turns in one row, and turns of one conversation that are put in order together.
WIDTH, CHUNK = 4, 1024


def number_turns(turns: DataFrame) -> DataFrame:
    """Numbers each conversation's turns from 1, by ``turn`` with nulls first, as ``position``.

    Of equal turns, the one whose role and then text comes first in order comes first. A long
    conversation is put in order chunk by chunk.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.where("conv_id is not null").withColumn("chunk", F.coalesce(F.floor(F.col("turn") / CHUNK), F.lit(-(1 << 62))))
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = turns.groupBy("conv_id", "chunk").count().select("conv_id", "chunk", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("conv_id", "chunk").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    placed = turns.withColumn("place", place).join(before, ["conv_id", "chunk"])
    return placed.select("conv_id", (F.col("before") + F.col("place")).alias("position"), "role", "text")


def _xor(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a.bitwiseXOR(b), columns)


def _rows(turns: DataFrame) -> DataFrame:
    """One row for each conversation and ``WIDTH`` turns.

    ``start`` is the row's number and the key of the prefix before it, ``t1`` and so on are the ids of
    its turns, ``b0`` and so on count the bytes of all turns up to there. A turn's id holds its position,
    and the key of a prefix combines the ids of its turns: two 64-bit hashes, each combined by XOR.
    """
    at = F.greatest(F.coalesce("position", F.lit(0)) - 1, F.lit(0)).cast("long")
    own = turns.select(
        "conv_id", F.coalesce("position", F.lit(0)).cast("long").alias("position"), F.floor(at / WIDTH).alias("row"), (at % WIDTH).alias("slot"),
        F.xxhash64("position", "role", "text").alias("x"), F.xxhash64("text", "position", "role").alias("y"), F.octet_length("text").cast("long").alias("bytes"),
    )
    slots = [F.when((F.col("slot") == i) & (F.col("position") > 0), F.struct("x", "y")) for i in range(WIDTH)]
    sizes = [F.when((F.col("slot") == i) & (F.col("position") > 0), F.col("bytes")).otherwise(0) for i in range(WIDTH)]
    real = lambda name: F.when(F.col("position") > 0, F.col(name)).otherwise(0)
    rows = own.groupBy("conv_id", "row").agg(
        *(F.max(slot).alias(f"t{i}") for i, slot in enumerate(slots, 1)), *(F.sum(size).alias(f"s{i}") for i, size in enumerate(sizes, 1)),
        F.bit_xor(real("x")).alias("x"), F.bit_xor(real("y")).alias("y"), F.sum(real("bytes")).alias("bytes"), F.max("position").alias("length"),
    ).withColumn("chunk", F.floor(F.col("row") * WIDTH / CHUNK))
    # what comes before a row: sums over the chunks before its own, and over the rows of its chunk
    earlier = lambda keys, by: Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    zero = lambda column: F.coalesce(column, F.lit(0))
    sums = {"x": F.bit_xor, "y": F.bit_xor, "bytes": F.sum}
    chunks = rows.groupBy("conv_id", "chunk").agg(*(total(name).alias(name) for name, total in sums.items()), F.max("length").alias("length"))
    chunks = chunks.select(
        "conv_id", "chunk", *(zero(total(name).over(earlier(["conv_id"], "chunk"))).alias(f"{name}_chunks") for name, total in sums.items()),
        F.max("length").over(Window.partitionBy("conv_id")).alias("whole"),
    )
    inside = earlier(["conv_id", "chunk"], "row")
    rows = rows.withColumns({f"{name}_rows": zero(total(name).over(inside)) for name, total in sums.items()}).join(chunks, ["conv_id", "chunk"])
    so_far = [F.col("bytes_chunks") + F.col("bytes_rows")]
    for i in range(1, WIDTH + 1):
        so_far.append(so_far[-1] + F.col(f"s{i}"))
    start = F.struct("row", *(F.col(f"{name}_chunks").bitwiseXOR(F.col(f"{name}_rows")).alias(name) for name in "xy"))
    return rows.select(
        "conv_id", start.alias("start"), *(f"t{i}" for i in range(1, WIDTH + 1)), *(size.alias(f"b{i}") for i, size in enumerate(so_far)),
        F.col("whole").alias("length"),
    )


def _prefixes(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregates the conversations of every prefix: its ``slot`` in its row, ``depth``, ``key`` and the aggregates."""
    ids = [f"t{i}" for i in range(1, WIDTH + 1)]
    # grouping_id has one bit for each column that is rolled up, from the last one on
    found = rows.rollup("start", *ids).agg(F.grouping_id().alias("rolled"), *aggregates)
    slot = F.lit(WIDTH) - F.bit_count("rolled")
    last = F.get(F.array(F.col("start.row") == 0, *(F.col(name).isNotNull() for name in ids)), F.col("slot"))
    found = found.withColumn("slot", slot.cast("int")).where("slot >= 0").where(last)
    key = F.struct(*(_xor([F.col(f"start.{k}"), *(F.coalesce(F.col(f"{name}.{k}"), F.lit(0)) for name in ids)]).alias(k) for k in "xy"))
    return found.withColumns({"depth": F.col("start.row") * WIDTH + F.col("slot"), "key": key}).drop("start", "rolled", *ids)


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's conversation ids, joined by commas. Rows come sorted; a list may go on in the next batch."""
    node, digest = None, None
    for batch in batches:
        owner, depth = (batch.column(name).to_numpy() for name in ("owner", "length"))
        members = pc.cast(batch.column("conv_id"), pa.string())
        edges = np.flatnonzero((owner[1:] != owner[:-1]) | (depth[1:] != depth[:-1])) + 1
        done = []
        for low, high in zip([0, *edges.tolist()], [*edges.tolist(), len(batch)]):
            if low == high:
                continue
            listed = ",".join(members[low:high].to_pylist()).encode()
            if node == (owner[low], depth[low]):
                digest.update(b"," + listed)
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (owner[low], depth[low]), hashlib.sha256(listed)
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    owner, depth, digest = zip(*rows) if rows else ((), (), ())
    return pa.record_batch({"conv_id": pa.array(owner, pa.int64()), "depth": pa.array(depth, pa.int64()), "ends_sha256": pa.array(digest, pa.string())})


def prefix_nodes(turns: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns of the conversations, the empty one included.

    ``turns`` has ``conv_id`` (a whole number), ``position`` (1, 2, ... in each conversation, as
    ``number_turns`` gives it), ``role`` and ``text``, both not null. A conversation without turns has one
    row, whose position is null. No rows give no nodes.

    A node is named by the smallest conversation that starts with it (``conv_id``) and its ``depth``;
    ``parent_conv_id`` names the node one turn shorter. ``n_convs`` counts the conversations that start
    with it, ``n_children`` the nodes one turn longer, ``n_leaves`` the nodes below it (or itself) that no
    conversation continues. ``saved_tokens`` is what storing shared turns once saves from here on, in
    bytes of text. ``ends_sha256`` is a digest of the conversations that end here: their ids in ascending
    order, joined by commas.
    """
    shared_root(turns.sparkSession)
    rows = _rows(turns).checkpoint()
    nodes = _prefixes(rows, F.min("conv_id").alias("owner"), F.max("length").alias("longest")).select("key", "depth", "owner", "longest").checkpoint()
    own = nodes.groupBy(F.col("owner").alias("conv_id")).agg(F.min("depth").alias("branch"), F.max((F.col("longest") == F.col("depth")).cast("int")).alias("leaf"))

    # each conversation's last prefix that belongs to another one: where it branches off, or ends
    branch = F.coalesce("branch", F.col("length") + 1)
    rows = rows.join(own, "conv_id", "left").withColumns({"branch": branch, "leaf": F.coalesce("leaf", F.lit(0))})
    slot = F.col("branch") - 1 - F.col("start.row") * WIDTH
    here = (slot.between(1, WIDTH)) | (F.col("start.row") == 0) & (slot <= 0)
    taken = lambda k: _xor([F.col(f"start.{k}"), *(F.when(slot >= i, F.col(f"t{i}.{k}")).otherwise(0) for i in range(1, WIDTH + 1))])
    shared = F.get(F.array(*(f"b{i}" for i in range(WIDTH + 1))), F.greatest(slot, F.lit(0)).cast("int"))
    convs = rows.where(here).select(
        "conv_id", "length", "branch", "leaf", shared.alias("shared"), F.struct(*(taken(k).alias(k) for k in "xy")).alias("key"), (F.col("branch") - 1).alias("depth"),
    )
    convs = convs.join(nodes.select("key", "depth", F.col("owner").alias("host")), ["key", "depth"], "left").drop("key", "depth").checkpoint()

    rows = rows.drop("branch", "leaf", "length").join(convs, "conv_id")
    saved = [F.sum(F.greatest(F.col("shared") - F.col(f"b{max(i - 1, 0)}"), F.lit(0))).alias(f"saved{i}") for i in range(WIDTH + 1)]
    first = F.min(F.struct("conv_id", "branch", "host", "length")).alias("first")
    trie = _prefixes(rows, first, F.count("*").alias("n_convs"), F.sum("leaf").cast("long").alias("n_leaves"), *saved).select(
        "first.conv_id", "depth", F.when(F.col("depth") > F.col("first.branch"), F.col("first.conv_id")).otherwise(F.col("first.host")).alias("parent_conv_id"),
        "n_convs", (F.col("first.length") > F.col("depth")).cast("long").alias("goes_on"), "n_leaves",
        F.get(F.array(*(f"saved{i}" for i in range(WIDTH + 1))), F.col("slot")).alias("saved_tokens"),
    )
    branches = convs.where("branch between 1 and length").groupBy(F.col("host").alias("conv_id"), (F.col("branch") - 1).alias("depth")).agg(F.count("*").alias("branches"))
    ends = convs.select(F.when(F.col("branch") > F.col("length"), F.col("host")).otherwise(F.col("conv_id")).alias("owner"), "length", "conv_id")
    ends = ends.repartition("owner", "length").sortWithinPartitions("owner", "length", "conv_id").mapInArrow(_list_digests, "conv_id long, depth long, ends_sha256 string")
    return trie.join(branches, ["conv_id", "depth"], "left").join(ends, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", (F.col("goes_on") + F.coalesce("branches", F.lit(0))).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
