"""Corpus jobs over the tables of a folder: ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Each takes a session and the folder, and returns a DataFrame with one row per document unless it
says otherwise. Digests stand in for whole texts, which makes results easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropstat.llm import (
    byte_bpe,
    decontamination,
    jaccard_join,
    language_id,
    language_model,
    lexical_search,
    personal_data,
    quality,
    repeated_spans,
    simhash,
    suffix_dedup,
    vector_search,
)

RANKS = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, which depends on its id alone."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def tokenizer() -> byte_bpe.Tokenizer:
    """The multilingual byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return byte_bpe.Tokenizer.load(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two folds of three; ``held_out`` marks the third."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.fit(docs.where(_fold(3) != 1))
    return language_id.predict(docs, model).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has, and digests of its token ids and of what they decode to."""
    own = tokenizer()
    decoded = byte_bpe.decode(byte_bpe.encode(_table(spark, data_dir, "documents"), own), own)
    return decoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", ",").cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def unrepeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the runs of 50 words that an earlier document has."""
    left = repeated_spans.remove_repeated(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item: one row for each pair."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def _written(spans: Column) -> Column:
    name = F.array(*map(F.lit, personal_data.KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(name, s["kind"] + 1), s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, as ``kind:start:end`` in characters, and how much of each kind."""
    found = personal_data.personal_spans(_table(spark, data_dir, "documents"))
    kinds = personal_data.KINDS[:-1]
    count = lambda i: F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long")
    return found.select(
        "doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(kinds)),
        F.sha2(_written(F.filter("spans", lambda s: s["kind"] < len(kinds))).cast("binary"), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors nearest to each vector whose id divides by 50: one row for each pair."""
    vectors = _table(spark, data_dir, "embeddings")
    return vector_search.top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is by a model of four folds in five; ``held_out`` marks the fifth."""
    docs = _table(spark, data_dir, "documents")
    model = language_model.fit(docs.where(_fold(5) != 1))
    return language_model.score(docs, model).select(
        "doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.OrdinalModel:
    """Learns grades from the labels: 0 for toxic texts, 1 for other poor ones, 2 for good ones."""
    rating = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return quality.fit(docs, labels.select("doc_id", rating.alias("grade")))


def text_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected grade of each document, the probability of the highest one, and whether to keep it."""
    docs = _table(spark, data_dir, "documents")
    return quality.grade(docs, quality_model(docs, _table(spark, data_dir, "labels")))


def unrepeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document's bytes without the strings of 400 bytes that occur more than once."""
    left = suffix_dedup.remove_repeated_bytes(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of each document whose members are linked by nine in ten shared three-word shingles."""
    return jaccard_join.jaccard_components(_table(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by the terms they share: one row for each pair."""
    return lexical_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document, and the group whose fingerprints are linked by three differing bits or fewer."""
    grouped = simhash.fingerprint_components(_table(spark, data_dir, "documents"))
    return grouped.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
