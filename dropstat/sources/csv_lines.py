"""Landed move CSV files, read as lines ``(file_name, line_number, line)``.

Each file starts with a header; fields bind by position to game_id, player_id, move_number,
move_column and result, whatever the header calls them. Line 1, blank lines and lines equal
to the file's own header are not records. Every other line is one record: fields split on
commas outside double quotes, a field wrapped in double quotes loses them, missing fields are NULL, extra fields
are dropped and an empty field is NULL. An integer field that is not a plain decimal within
int range is NULL while the row stays.

Lines equal to a header are taken out by an anti-join on file and text, so no window or join
key ever holds a whole file.
"""

from __future__ import annotations

import re
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropstat.functions.columns import is_plain_int, plain_int

FIELDS = ("game_id", "player_id", "move_number", "move_column", "result")
INT_FIELDS = ("player_id", "move_number", "move_column")
PARSED_COLUMNS = ("file_name", "line_number") + FIELDS


# A field and the comma before it. Only a field that is quoted as a whole may hold commas.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def _unquote(field: Column) -> Column:
    quoted_field = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(quoted_field, F.substring(field, 2, 2**31 - 1).substr(F.lit(1), F.length(field) - 2)).otherwise(field)


def split_fields(line: str) -> Column:
    """The fields of a line, without the double quotes around them."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1)), _unquote)


def record_lines(lines: DataFrame) -> DataFrame:
    """The lines of each file that are records, with their split, unquoted fields as
    ``fields`` (array<string>)."""
    headers = lines.where(F.col("line_number") == 1).select(
        "file_name", "line"
    )
    candidates = lines.where(
        (F.col("line_number") != 1) & F.col("line").rlike(r"\S")
    )
    records = candidates.join(headers, ["file_name", "line"], "left_anti")
    return records.select("file_name", "line_number", "line", split_fields("line").alias("fields"))


def _name_below(folder: str, path: Column) -> Column:
    """A file's path relative to ``folder``, from the full path as Spark reports it."""
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.get(F.split(plain, re.escape(urlsplit(folder).path.rstrip("/") + "/"), 2), 1)


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name`` of every file below ``folder`` that holds anything; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return files.select(_name_below(folder, F.col("_metadata.file_path")).alias("file_name"))


def read_landed_records(spark: SparkSession, folder: str) -> DataFrame:
    """The record lines of all CSV files below ``folder``: ``file_name``, ``line`` and ``fields``.

    Large files are split over several tasks. A file's header is the first line of its first
    split; Spark numbers the rows of a split in the order of their lines."""
    lines = (
        spark.read.option("recursiveFileLookup", True).text(folder)
        .select(
            _name_below(folder, F.col("_metadata.file_path")).alias("file_name"), F.col("value").alias("line"),
            F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"),
        )
    )
    headers = lines.groupBy("file_name").agg(F.min_by("line", "place").alias("line"))
    records = lines.where(F.col("line").rlike(r"\S")).join(headers, ["file_name", "line"], "left_anti")
    return records.select("file_name", "line", split_fields("line").alias("fields"))


def _field(i: int) -> Column:
    value = F.get(F.col("fields"), i)
    return F.when(value != "", value)


def typed_fields() -> list[Column]:
    out = []
    for i, name in enumerate(FIELDS):
        raw = _field(i)
        out.append((plain_int(raw) if name in INT_FIELDS else raw).alias(name))
    return out


def parse_move_lines(lines: DataFrame) -> DataFrame:
    """Typed move rows of landed CSV lines, keyed by (file_name, line_number)."""
    return record_lines(lines).select("file_name", "line_number", *typed_fields())


def quarantine_reason() -> Column:
    """The first reason a record line is not a clean move record, else NULL."""
    n = F.size("fields")
    missing = F.lit(False)
    for i in range(4):
        missing = missing | F.coalesce(F.get(F.col("fields"), i) == "", F.lit(True))
    bad_int = F.lit(False)
    for i in (1, 2, 3):
        bad_int = bad_int | ~is_plain_int(F.get(F.col("fields"), i))
    return (
        F.when(n != 5, F.lit("field_count"))
        .when(missing, F.lit("missing_field"))
        .when(bad_int, F.lit("bad_integer"))
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Record lines that fail, with the raw line and the first failing reason."""
    return (
        record_lines(lines)
        .select("file_name", "line_number", "line", quarantine_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )
