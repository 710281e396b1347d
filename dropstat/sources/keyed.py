"""Tables that are kept current key by key, with every earlier state still readable.

An update writes all rows that its keys have from a given day on, and nothing else; a reader takes
each key's rows of its newest day. A row is therefore written only when its key changes, however
large the table is. Layout::

    <root>/runs/<run id>/   Parquet files of one update, which may hold several days
    <root>/commits/         one row per finished update

An update that stops before its commit is never read. If an update is run again, its newest run counts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropstat.config import new_run_id

#: The columns that say from which day on a row holds, and which update wrote it.
SINCE, RUN = "since", "run"
#: In ``states``: the first day on which a row no longer holds, null for the newest ones.
UNTIL = "until"


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, key: str, schema: str):
        """``schema`` names the table's columns, ``key`` among them."""
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self.schema = f"{schema}, {SINCE} date, {RUN} string"

    def _commits(self) -> DataFrame:
        schema = f"{RUN} string, last date"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def last_day(self):
        """The last day that an update has brought in, or None."""
        return self._commits().agg(F.max("last")).first()[0]

    def _read(self, runs: list[str]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.root}/runs/{run}" for run in runs))

    def _newest(self, rows: DataFrame) -> DataFrame:
        place = F.struct(SINCE, RUN)
        newest = rows.withColumn("newest", F.max(place).over(Window.partitionBy(self.key))).where(place == F.col("newest"))
        return newest.drop("newest", SINCE, RUN)

    def read(self, until: str | None = None) -> DataFrame:
        """The table now, or as it was after the day ``until``."""
        rows = self._read([row[0] for row in self._commits().select(RUN).collect()])
        return self._newest(rows if until is None else rows.where(F.col(SINCE) <= F.lit(until).cast("date")))

    def states(self) -> DataFrame:
        """All rows that the table ever had, each with the days ``since`` and ``until`` which it held."""
        rows = self._read([row[0] for row in self._commits().select(RUN).collect()])
        updates = rows.groupBy(self.key, SINCE).agg(F.max(RUN).alias(RUN))
        until = F.lead(SINCE).over(Window.partitionBy(self.key).orderBy(SINCE))
        return rows.join(updates.withColumn(UNTIL, until), [self.key, SINCE, RUN]).drop(RUN)

    def rows_of(self, keys: DataFrame, before) -> DataFrame:
        """The rows that ``keys`` (one column) have before a day. Only updates that name one of them are read whole."""
        earlier = self._read([row[0] for row in self._commits().select(RUN).collect()]).where(F.col(SINCE) < F.lit(before))
        holding = [row[0] for row in earlier.join(keys, self.key, "left_semi").select(RUN).distinct().collect()]
        return self._newest(self._read(holding).where(F.col(SINCE) < F.lit(before)).join(keys, self.key, "left_semi"))

    def update(self, rows: DataFrame, last) -> None:
        """Makes ``rows`` all that their keys have from the day in ``since`` on. ``last`` is the last day of the update."""
        run = new_run_id()
        rows.withColumn(RUN, F.lit(run)).write.parquet(f"{self.root}/runs/{run}")
        self.spark.createDataFrame([(run, last)], f"{RUN} string, last date").coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
