"""Incrementally maintained results of a stream.

Each micro-batch is written to a raw table partitioned by a coarse key ``part`` (a block of UTC days, or
a hash bucket of a game or a shard) and by the batch id. The result rows of every ``part``
the batch touched are then recomputed from all raw rows of that ``part`` and overwrite just
those result partitions. Because the recompute reads the durable raw table, and both writes
replace whole partitions named by the batch, a batch that is replayed after a restart gives
the same table: nothing is lost or doubled, and rows count however late they arrive. The
result must depend only on rows that share a ``part``, which the chosen key guarantees.

The raw and result tables live under the shared folder named by ``spark.checkpoint.dir``,
next to the stream's own checkpoint, which records the files already read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "part"
BATCH = "_batch"


def hash_bucket(column: str, buckets: int) -> Column:
    """A stable bucket of ``column`` in [0, buckets), the same for every row of one value."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


def utc_day_number(ts: str) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int")


class IncrementalView:
    """A result table kept current from micro-batches (see the module docstring).

    ``part_of`` maps a batch to the partition key column, ``compute`` maps raw rows (with the
    ``part`` column) to result rows that must keep ``part``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        part_of: Callable[[DataFrame], Column],
        compute: Callable[[DataFrame], DataFrame],
        side_outputs: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.part_of = part_of
        self.compute = compute
        self.side_outputs = dict(side_outputs or {})

    @property
    def raw_path(self) -> str:
        return f"{self.root}/raw"

    @property
    def result_path(self) -> str:
        return f"{self.root}/result"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.root}/checkpoint"

    def _raw_schema(self) -> T.StructType:
        return T.StructType(
            self.schema.fields
            + [T.StructField(PART, T.IntegerType()), T.StructField(BATCH, T.LongType())]
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        staged = batch.select(*[F.col(f.name) for f in self.schema.fields]).withColumn(
            PART, self.part_of(batch)
        ).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        staged = staged.persist()
        try:
            touched = [r[0] for r in staged.select(PART).distinct().collect()]
            if not touched:
                return
            (
                staged.sortWithinPartitions(PART)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(PART, BATCH)
                .parquet(self.raw_path)
            )
        finally:
            staged.unpersist()
        raw = (
            self.spark.read.schema(self._raw_schema())
            .parquet(self.raw_path)
            .where(F.col(PART).isin(touched))
            .drop(BATCH)
        )
        outputs = {self.result_path: self.compute}
        outputs.update({f"{self.root}/{name}": fn for name, fn in self.side_outputs.items()})
        for path, fn in outputs.items():
            # Rows of one partition go together, and a large partition is split over several tasks.
            (
                fn(raw)
                .hint("rebalance", PART)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(PART)
                .parquet(path)
            )

    def run(self, stream: DataFrame, query_name: str | None = None) -> None:
        """Processes everything the stream has now, then stops (``availableNow``)."""
        writer = (
            stream.writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", self.checkpoint_path)
            .trigger(availableNow=True)
        )
        if query_name:
            writer = writer.queryName(query_name)
        writer.start().awaitTermination()

    def result(self, result_schema: T.StructType | None = None, output: str | None = None) -> DataFrame:
        """The maintained result, or the side output named ``output``."""
        path = f"{self.root}/{output}" if output else self.result_path
        reader = self.spark.read
        if result_schema is not None:
            reader = reader.schema(
                T.StructType(result_schema.fields + [T.StructField(PART, T.IntegerType())])
            )
        return reader.parquet(path).drop(PART)
