"""Prepares a document table for training: from raw texts to token ids, in five stages.

Each stage takes the session, the documents that the stage before kept, and the folder of the
tables, and returns a DataFrame. All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropstat.config import new_run_id, shared_root
from dropstat.llm import byte_bpe, decontamination, jaccard_join, jobs, personal_data, quality


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier, fitted on the rated ones, rejects.

    Without ratings, or with one grade only, all documents stay.
    """
    return quality.grade(docs, jobs.quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet")), carry=True)


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """Adds a key made of id and text, as ids may repeat or be missing, and names its column, unlike any of ``docs``.

    Documents without an id have the largest keys."""
    key = "_" * max(map(len, docs.columns)) + "key"
    return docs.withColumn(key, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))), key


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Documents are near copies if they share four in five of their five-word shingles, directly or
    through others. Different texts under one id are judged each on its own; of rows that repeat id
    and text one stays. Only rows with neither an id nor words all stay.
    """
    keyed, key = _keyed(docs)
    groups = jaccard_join.jaccard_components(keyed, shingle=5, percent=80, id_col=key)
    copies = groups.where(F.col(key) != F.col("component_id")).select(key).distinct()
    kept = keyed.join(copies, key, "left_anti")
    named = groups.where((F.col("n_shingles") > 0) | ~F.col(f"{key}.no_id"))
    repeated = named.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key)
    if repeated.isEmpty():
        return kept.select(docs.columns)
    return kept.join(repeated, key, "left_anti").select(docs.columns).unionByName(
        kept.join(repeated, key, "left_semi").dropDuplicates([key]).select(docs.columns)
    )


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    keyed, key = _keyed(docs)
    leaks = decontamination.contaminated(keyed, spark.read.parquet(f"{data_dir}/benchmark.parquet"), id_col=key)
    return keyed.join(leaks.select(key).distinct(), key, "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in the texts by labels. All documents stay."""
    return personal_data.sanitise(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the token ids of each text in a column ``tokens``."""
    return byte_bpe.encode(docs, jobs.tokenizer(), keep=docs.columns)


STAGES = [
    ("quality", keep_good),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written below ``spark.checkpoint.dir`` and read again."""
    folder = f"{shared_root(spark)}/corpus-{new_run_id()}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
