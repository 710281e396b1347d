"""Versioned tables and CSV exports.

A stored table is a folder of immutable versions plus a commit log::

    <root>/<name>/versions/<run id>/   ORC files of one complete run
    <root>/<name>/commits/             one row per committed version

A run writes its version first and appends its commit row only after that write has
completed, so a run stopped at any point leaves at most an uncommitted folder that readers
never see: they always read the newest committed version. Rerunning simply writes a new
version. Under the session catalog the public name is then repointed to the new version, so
SQL readers see the last completed load too. Older versions are kept; pruning them is left
to the operator, since a reader may still be scanning one.
"""

from __future__ import annotations

import os
import shutil
from collections.abc import Iterator
from urllib.parse import urlsplit
from urllib.request import url2pathname

from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropstat.config import new_run_id, shared_root

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


class TableStore:
    """Publishes DataFrames as versioned, atomically replaced tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self, name: str) -> str:
        return f"{self.root}/{name}/commits"

    def publish(self, df: DataFrame, name: str, fmt: str = "orc", compression: str = "snappy") -> str:
        """Writes ``df`` as a new version of table ``name`` and makes it current. Returns the
        version's path. If the write fails, the previous version stays current."""
        version = new_run_id()
        path = f"{self.root}/{name}/versions/{version}"
        df.write.format(fmt).option("compression", compression).mode("errorifexists").save(path)
        commit = self.spark.createDataFrame(
            [(name, version, path, fmt)], "name string, version string, path string, format string"
        ).withColumn("committed_at", F.current_timestamp())
        commit.coalesce(1).write.mode("append").parquet(self._commits(name))
        self.register(name)
        return path

    def current(self, name: str) -> tuple[str, str] | None:
        """(path, format) of the newest committed version, or None if there is none."""
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commits(name))
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":  # no commit log yet
                return None
            raise
        row = log.orderBy(F.col("version").desc()).select("path", "format").limit(1).collect()
        return (row[0]["path"], row[0]["format"]) if row else None

    def read(self, name: str) -> DataFrame:
        """The newest committed version of ``name``."""
        found = self.current(name)
        if found is None:
            raise LookupError(f"table {name!r} has no committed version under {self.root}")
        path, fmt = found
        return self.spark.read.format(fmt).load(path)

    def register(self, name: str) -> None:
        """Points the session catalog's table ``name`` at the newest committed version."""
        found = self.current(name)
        if found is None:
            return
        path, fmt = found
        ident = "`" + name.replace("`", "``") + "`"
        location = path.replace("'", "\\'")
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {ident} SET LOCATION '{location}'")
            self.spark.sql(f"REFRESH TABLE {ident}")
        else:
            self.spark.sql(f"CREATE TABLE {ident} USING {fmt} LOCATION '{location}'")


# The writer trims outer spaces by default; exports keep text exactly as stored.
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_csv(df: DataFrame, path: str, order_by: list | None = None) -> str:
    """Overwrites ``path`` with ``df`` as one UTF-8 CSV file with a header line.

    Without ``order_by``, on a mounted file system, every task writes its rows of two or more columns at
    their own place in the file. Otherwise the rows are gathered into one partition by a shuffle, so the work before it
    stays parallel, and sorted within it (a shuffle does not keep an earlier order). NULL is written
    as an empty field.
    """
    # to_csv gives no line for a row whose only column is NULL.
    if order_by is None and len(df.columns) > 1 and _is_mounted(df.sparkSession, path):
        return _export_side_by_side(df, path)
    single = df.repartition(1)
    if order_by:
        single = single.sortWithinPartitions(*order_by)
    _write_csv(single, path)
    return path


def _write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(header=True, encoding="UTF-8", **_KEEP_SPACES).csv(path)


def _is_mounted(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` lies on a file system that tasks can open files of, not in an object store or HDFS."""
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
    return (urlsplit(path).scheme or urlsplit(default).scheme) == "file"


def _export_side_by_side(df: DataFrame, path: str) -> str:
    spark = df.sparkSession
    shared_root(spark)
    # Stored once, so that the sizes hold for the rows that are written, also when a task is repeated.
    line = F.concat(F.to_csv(F.struct("*"), _KEEP_SPACES), F.lit("\n"))
    lines = df.select(F.encode(line, "UTF-8").alias("line")).checkpoint()
    sizes = lines.groupBy(F.spark_partition_id().alias("part")).agg(F.sum(F.length("line")).alias("size")).collect()

    _write_csv(spark.createDataFrame([], df.schema), path)
    [header] = spark.read.text(path).inputFiles()
    header = url2pathname(urlsplit(header).path)
    folder, name = os.path.split(header)
    growing = f"{folder}/_{name}"  # readers skip names that begin with an underscore
    shutil.copyfile(header, growing)
    starts, end = {}, os.path.getsize(growing)
    for row in sizes:
        starts[row.part] = end
        end += row.size

    def write(rows: Iterator[Row]) -> None:
        start = starts.get(TaskContext.get().partitionId())
        if start is not None:
            with open(growing, "r+b") as file:
                file.seek(start)
                file.writelines(row.line for row in rows)

    lines.foreachPartition(write)
    checksum = f"{folder}/.{name}.crc"  # of the header alone
    if os.path.exists(checksum):
        os.remove(checksum)
    os.replace(growing, header)
    return path


# The writer puts NULL as an empty field and the empty string as "". Reading with a null
# marker that never occurs in text keeps the two apart: unquoted empty fields still read as
# NULL, quoted ones as the empty string.
_READ_OPTIONS = {"nullValue": "\u0000", "encoding": "UTF-8", "multiLine": "true", **_KEEP_SPACES}


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Reads an export back with the schema of the DataFrame that wrote it.

    Spark reads a CSV file whose values may hold line breaks in one task. A file of several blocks is
    therefore read as lines, which tasks share, and the lines of a record are put together again."""
    lines = spark.read.option("lineSep", "\n").text(path)
    if lines.rdd.getNumPartitions() <= 1:
        return spark.read.options(header=True, **_READ_OPTIONS).schema(schema).csv(path)
    schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    parsed = F.from_csv("text", schema.toDDL(), {**_READ_OPTIONS, "lineSep": "\n"})
    return _records(lines).where(F.col("record") > 1).select(parsed.alias("row")).select("row.*")


def _records(lines: DataFrame) -> DataFrame:
    """The records of a CSV file, numbered from 1 in ``record``, each with its whole ``text``. A line begins
    a record if an even number of quotes stands before it, escaped ones aside."""
    plain = F.regexp_replace("value", r"(?s)\\.", "")
    placed = lines.select(
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"), "value",
        (F.length(plain) - F.length(F.replace(plain, F.lit('"')))).alias("quotes"),
    )
    begins = ((F.col("quotes_so_far") - F.col("quotes")) % 2 == 0).cast("int")
    numbered = _running_total(_running_total(placed, "quotes").withColumn("begins", begins), "begins")
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "line", "value"))), lambda x: x["value"]), "\n")
    return numbered.groupBy(F.col("begins_so_far").alias("record")).agg(text.alias("text"))


def _running_total(lines: DataFrame, column: str) -> DataFrame:
    """Adds ``<column>_so_far``, the total of ``column`` up to each line. Only one row per block meets in one task."""
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("block").agg(F.sum(column).alias("total")).select(
        "block", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before")
    )
    within = F.sum(column).over(Window.partitionBy("block").orderBy("line"))
    return lines.withColumn("within", within).join(F.broadcast(blocks), "block").withColumn(
        f"{column}_so_far", F.col("before") + F.col("within")
    ).drop("within", "before")
