"""The paged player-profile listing.

Pages arrive as rows ``(shard, page, body, fetched_at)``: every shard is an independent listing
paged from 0, and ``body`` is the page's JSON array of profile records. A shard's listing ends
before the first page whose body is an empty JSON array (white space ignored); pages above it,
such as stale copies kept after the end marker, are not part of the listing. A page missing
below the end marker, or a shard with no end marker, fails the job with a message that names
the shard and the page, since a silently truncated listing would corrupt every report.

Everything is computed with aggregates over ``(shard, page)`` keys, never a window over a
whole shard, so a shard with very many pages is still spread over many tasks. The per-shard
tables are one row per shard; Spark's adaptive execution broadcasts them when they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropstat.functions.columns import col_of
from dropstat.operators.inventory import field_inventory

_S = T.StringType()
_L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# A profile record. postcode is a number for some countries and text for others, so it is
# declared as text; JSON numbers then keep their written decimal form.
PROFILE_DATA_SCHEMA = _struct(
    ("gender", _S),
    ("name", _struct(("title", _S), ("first", _S), ("last", _S))),
    ("email", _S),
    ("login", _struct(("username", _S), ("uuid", _S))),
    ("dob", _struct(("date", _S), ("age", _L))),
    ("registered", _struct(("date", _S), ("age", _L))),
    ("phone", _S),
    (
        "location",
        _struct(
            ("city", _S),
            ("postcode", _S),
            ("coordinates", _struct(("latitude", _S), ("longitude", _S))),
        ),
    ),
    ("nat", _S),
    ("languages", T.ArrayType(_S)),
    ("devices", T.ArrayType(_struct(("kind", _S), ("os", _S)))),
    ("bio", _S),
)
PROFILE_RECORD_SCHEMA = _struct(("id", _L), ("data", PROFILE_DATA_SCHEMA))

# JSON white space is space, tab, line feed and carriage return.
_EMPTY_ARRAY = r"^[ \t\n\r]*\[[ \t\n\r]*\][ \t\n\r]*$"


def is_end_marker(body: str | Column) -> Column:
    """True when a page body is an empty JSON array, white space ignored. A regular
    expression decides this without parsing long bodies."""
    return F.coalesce(col_of(body).rlike(_EMPTY_ARRAY), F.lit(False))


def _materialize(df: DataFrame) -> DataFrame:
    from dropstat.config import shared_root

    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shard_ends(pages: DataFrame) -> DataFrame:
    """One row per shard: ``end_page`` (NULL without an end marker) and ``max_page``."""
    return pages.groupBy("shard").agg(
        F.min(F.when(is_end_marker("body"), F.col("page"))).alias("end_page"),
        F.max("page").alias("max_page"),
    )


def listing_problems(pages: DataFrame, ends: DataFrame | None = None) -> DataFrame:
    """One row per shard whose listing cannot be trusted, with the page to report:
    ``problem`` is 'no_end_marker' (page = highest page seen) or 'gap' (page = the lowest
    page number missing below the end marker)."""
    ends = ends if ends is not None else shard_ends(pages)
    present = (
        pages.select("shard", "page")
        .join(ends.select("shard", "end_page"), "shard")
        .where(F.col("page") < F.col("end_page"))
        .distinct()
    )
    expected_next = present.select(
        "shard", (F.col("page") + 1).alias("page"), "end_page"
    ).where(F.col("page") < F.col("end_page"))
    first_page = ends.where(F.col("end_page") > 0).select(
        "shard", F.lit(0).alias("page"), "end_page"
    )
    missing = (
        expected_next.unionByName(first_page)
        .join(present.select("shard", "page"), ["shard", "page"], "left_anti")
        .groupBy("shard")
        .agg(F.min("page").alias("page"))
        .withColumn("problem", F.lit("gap"))
    )
    unterminated = ends.where(F.col("end_page").isNull()).select(
        "shard", F.col("max_page").alias("page"), F.lit("no_end_marker").alias("problem")
    )
    return missing.unionByName(unterminated)


def listed_pages(pages: DataFrame) -> DataFrame:
    """The pages that make up each shard's listing, failing the job on a gap below the end
    marker or on a shard without one. Columns of ``pages`` are kept."""
    # One row per shard, written once with a reliable checkpoint: every later branch reads
    # it instead of rescanning and re-matching the page bodies.
    ends = _materialize(shard_ends(pages))
    problems = listing_problems(pages, ends).withColumnRenamed("page", "problem_page")
    checked = (
        pages.join(ends.select("shard", "end_page"), "shard")
        .join(problems, "shard", "left")
    )
    message = F.format_string(
        "profile listing of shard %s is unusable: %s at page %s",
        F.col("shard").cast("string"),
        F.col("problem"),
        F.col("problem_page").cast("string"),
    )
    # One predicate both keeps the pages below the end and fails on a bad shard. It reads the
    # left-joined problem column, so Spark cannot push any part of it below that join, and it
    # is NULL-tolerant, so no IS NOT NULL filter on end_page is inferred and pushed down.
    keep = F.when(F.col("problem").isNotNull(), F.raise_error(message).cast("boolean")).otherwise(
        F.coalesce(F.col("page") < F.col("end_page"), F.lit(False))
    )
    return checked.where(keep).drop("end_page", "problem", "problem_page")


def parse_records(listed: DataFrame, schema: T.StructType = PROFILE_RECORD_SCHEMA) -> DataFrame:
    """One row per record of each listed page: shard, page, fetched_at, slot (0-based position
    in the page's array) and ``record``, the parsed struct. Repeats are kept. A page whose body
    is not a JSON array of records fails the job, which names the shard and the page."""
    message = F.format_string(
        "profile listing of shard %s is unusable: page %s can't be parsed",
        F.col("shard").cast("string"),
        F.col("page").cast("string"),
    )
    records = F.coalesce(F.from_json("body", T.ArrayType(schema)), F.raise_error(message))
    return listed.select(
        "shard",
        "page",
        "fetched_at",
        F.posexplode(records).alias("slot", "record"),
    )


def profile_records(pages: DataFrame) -> DataFrame:
    """One row per profile record of every shard's listing, with its position."""
    return parse_records(listed_pages(pages)).select(
        "shard",
        "page",
        "slot",
        F.col("record.id").alias("id"),
        F.col("record.data.email").alias("email"),
        F.col("record.data.nat").alias("nat"),
    )


def profile_fields(pages: DataFrame) -> DataFrame:
    """Every field that the listing's records hold, declared or not, with its JSON types and counts."""
    slots = listed_pages(pages).select("shard", "page", F.posexplode(F.expr("cast(parse_json(body) as array<variant>)")).alias("slot", "value"))
    return field_inventory(slots.select(F.struct("shard", "page", "slot").alias("record"), "value"))


def page_audit(pages: DataFrame) -> DataFrame:
    """One row per shard: where its listing ends, how many pages and records it holds, whether
    a page below the end is missing, and how many pages lie above the end or are not arrays.
    Unlike the listing itself, the audit reports problems instead of failing."""
    ends = shard_ends(pages)
    with_end = pages.join(ends, "shard")
    # Without an end marker the listing never ends: every page is below the end.
    below = F.col("end_page").isNull() | (F.col("page") < F.col("end_page"))
    elements = F.size(F.from_json("body", "array<string>"))
    is_array = elements.isNotNull() & (elements >= 0)
    per_shard = with_end.groupBy("shard").agg(
        F.first("end_page").alias("end_page"),
        F.first("max_page").alias("max_page"),
        F.count_distinct(F.when(below, F.col("page"))).alias("listed_pages"),
        F.sum(F.when(below & is_array, elements).otherwise(F.lit(0))).cast("bigint").alias("records"),
        F.count(F.when(F.col("page") > F.col("end_page"), F.lit(1))).alias("ignored_pages"),
        F.count(F.when(below & ~F.coalesce(is_array, F.lit(False)), F.lit(1))).alias("bad_pages"),
    )
    expected = F.coalesce(F.col("end_page"), F.col("max_page") + 1)
    return per_shard.select(
        "shard",
        F.col("end_page").cast("int").alias("end_page"),
        "listed_pages",
        "records",
        F.coalesce(F.col("listed_pages") < expected, F.lit(False)).alias("gap"),
        "ignored_pages",
        "bad_pages",
    )
