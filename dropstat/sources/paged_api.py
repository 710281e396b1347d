"""Reading a paged JSON listing from a URL template with Spark tasks.

Pages are fetched by a Python data source, ``paged_json``, whose input partitions are page
ranges, so the executors fetch in parallel and the driver never holds a page body. A
listing has no page count, so ``fetch_listing`` fetches in waves: each wave is one Spark job
over the next ``wave_pages`` pages of every still-open shard, and its rows ``(shard, page,
body, error, fetched_at)`` are appended to a table in the shared folder, so later steps never
fetch again. After each wave the driver reads one row per open shard: the lowest end-marker
page and the lowest failed page. A shard closes at its first empty page; a failed page below
it fails the load with the shard and page named, and so does reaching ``max_pages``, where one
is given, without an end marker. Of a page that was fetched more than once the newest copy
counts, so a load can simply be run again after a failure. Waves bound the load on the API: at most ``wave_pages`` requests per shard
are in flight per wave.

The URL template takes ``{shard}`` and ``{page}``; ``file://`` URLs work without a server.
"""

from __future__ import annotations

import time
import urllib.request
from urllib.error import HTTPError, URLError
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from dropstat.sources.profiles import is_end_marker

FETCH_SCHEMA = "shard bigint, page int, body string, error string, fetched_at timestamp"


class _PageRange(InputPartition):
    def __init__(self, shard: int, first: int, last: int):
        super().__init__((shard, first, last))
        self.shard, self.first, self.last = shard, first, last


def _is_absent(error: Exception) -> bool:
    if isinstance(error, HTTPError):
        return error.code in (404, 410)
    return isinstance(error, URLError) and isinstance(error.reason, FileNotFoundError)


def _fetch(url: str, timeout: float, retries: int) -> tuple[str | None, str | None]:
    error = None
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.read().decode("utf-8"), None
        except Exception as exc:  # retried unless there is no such page, then reported as the page's error
            error = f"{type(exc).__name__}: {exc}"
            if _is_absent(exc):
                break
            if attempt < retries:
                time.sleep(min(2.0**attempt, 10.0))
    return None, error


class PagedJsonReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.shards = [int(s) for s in options.get("shards", "0").split(",") if s != ""]
        self.first_page = int(options.get("first_page", "0"))
        self.pages = int(options.get("pages", "1"))
        self.pages_per_task = max(1, int(options.get("pages_per_task", "4")))
        self.timeout = float(options.get("timeout", "30"))
        self.retries = int(options.get("retries", "2"))

    def partitions(self):
        parts = []
        end = self.first_page + self.pages
        for shard in self.shards:
            for start in range(self.first_page, end, self.pages_per_task):
                parts.append(_PageRange(shard, start, min(start + self.pages_per_task, end)))
        return parts

    def read(self, partition):
        for page in range(partition.first, partition.last):
            url = self.url.format(shard=partition.shard, page=page)
            body, error = _fetch(url, self.timeout, self.retries)
            yield (partition.shard, page, body, error, datetime.now(timezone.utc))


class PagedJsonSource(DataSource):
    """``spark.read.format("paged_json")`` with options url, shards, first_page, pages,
    pages_per_task, timeout and retries."""

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        return FETCH_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedJsonReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(PagedJsonSource)


def _newest(fetched: DataFrame) -> DataFrame:
    newest = fetched.groupBy("shard", "page").agg(F.max_by(F.struct("body", "error", "fetched_at"), "fetched_at").alias("copy"))
    return newest.select("shard", "page", "copy.*")


def fetch_listing(
    spark: SparkSession,
    url_template: str,
    shards: list[int],
    store_path: str,
    wave_pages: int = 16,
    max_pages: int | None = None,
    pages_per_task: int = 4,
    timeout: float = 30.0,
    retries: int = 2,
) -> DataFrame:
    """Fetches every shard's listing up to its first empty page into ``store_path`` and
    returns the fetched pages as ``(shard, page, body, fetched_at)`` rows, ready for
    ``profile_records`` or ``users_table``."""
    register(spark)
    open_shards = sorted(set(shards))
    first = 0
    while open_shards:
        if max_pages is not None and first >= max_pages:
            raise RuntimeError(
                f"no end marker within {max_pages} pages for shards {open_shards[:10]}"
            )
        count = wave_pages if max_pages is None else min(wave_pages, max_pages - first)
        wave = (
            spark.read.format("paged_json")
            .option("url", url_template)
            .option("shards", ",".join(str(s) for s in open_shards))
            .option("first_page", first)
            .option("pages", count)
            .option("pages_per_task", pages_per_task)
            .option("timeout", timeout)
            .option("retries", retries)
            .load()
        )
        wave.write.mode("append").parquet(store_path)
        in_wave = (F.col("page") >= first) & (F.col("page") < first + count) & F.col("shard").isin(open_shards)
        fetched = _newest(spark.read.schema(FETCH_SCHEMA).parquet(store_path).where(in_wave))
        status = fetched.groupBy("shard").agg(
            F.min(F.when(F.col("error").isNull() & is_end_marker("body"), F.col("page"))).alias("end_page"),
            F.min(F.when(F.col("error").isNotNull(), F.col("page"))).alias("failed_page"),
        ).collect()
        still_open = []
        for row in status:
            end, failed = row["end_page"], row["failed_page"]
            if failed is not None and (end is None or failed < end):
                raise RuntimeError(f"fetching shard {row['shard']} failed at page {failed}")
            if end is None:
                still_open.append(row["shard"])
        open_shards = sorted(still_open)
        first += count
    stored = _newest(spark.read.schema(FETCH_SCHEMA).parquet(store_path))
    return stored.where(F.col("error").isNull()).select("shard", "page", "body", "fetched_at")
