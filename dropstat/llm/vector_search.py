"""Exact search for the vectors with the largest inner products, by branch and bound.

Candidates lie in blocks, one dimension after another. A query's products are summed over a few
dimensions at a time; after each step, what the rest of a candidate can still add is bounded by
the lengths of the remaining parts, and candidates that can no longer reach the best are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of candidates and of queries, and dimensions that are summed at a time.
CANDIDATES, QUERIES, DIMENSIONS = 4096, 512, 16
#: Once no more than this share of the pairs is left, they are kept as a list instead of a table.
COMPACT = 1 / 16


def _search(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of each query in one block, as (query, candidate, score) positions."""
    columns = np.ascontiguousarray(rows.T)  # one dimension after another
    depth = len(columns)
    rest = lambda x: np.sqrt(np.concatenate((np.cumsum(x[:, ::-1] ** 2, 1)[:, ::-1], np.zeros((len(x), 1))), 1))
    rest_rows, rest_queries = rest(rows), rest(queries)
    score = np.where(query_ids[:, None] == ids, -np.inf, 0.0)
    alive = score == 0
    least = np.full(len(queries), -np.inf)
    at = 0
    while at < depth and alive.mean() > COMPACT:
        to = min(at + DIMENSIONS, depth)
        score += queries[:, at:to] @ columns[at:to]
        at = to
        left = np.outer(rest_queries[:, at], rest_rows[:, at])
        if len(ids) >= k:
            # the k-th largest sum that a query is sure to reach, less what rounding may add
            sure = np.partition(score - left, len(ids) - k, 1)[:, len(ids) - k]
            least = sure - 1e-6 * (1 + np.abs(sure))
        alive = (score + left >= least[:, None]) & (score > -np.inf)
    query, row = np.nonzero(alive)
    score = score[query, row]
    while at < depth:
        to = min(at + DIMENSIONS, depth)
        for d in range(at, to):
            score += queries[query, d] * columns[d, row]
        at = to
        alive = score + rest_queries[query, at] * rest_rows[row, at] >= least[query]
        query, row, score = query[alive], row[alive], score[alive]
    order = np.lexsort((ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    best = place < k
    return query[best], row[best], score[best]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: float = 256.0) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``vectors`` with the largest inner products.

    Components count as ``floor(scale * x)``, so scores are whole numbers and exact while below
    2**53. Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``; ties go to the smaller
    id. A query is not compared with rows of its own id. Rows without an id, and vectors that are
    null, empty or hold a null or non-finite component, take no part. Vectors of different lengths
    are not compared with each other.
    """

    def clean(table: DataFrame) -> DataFrame:
        x = F.col(vector_col)
        whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) != float("inf")))
        return table.where(F.col(id_col).isNotNull() & (F.size(x) > 0) & whole).select(
            F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("x"), F.size(x).alias("length")
        )

    rows, asked = clean(vectors), clean(queries)
    sizes = rows.groupBy("length").agg(F.ceil(F.count("*") / CANDIDATES).cast("int").alias("blocks"))
    asked_sizes = asked.groupBy("length").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("sheets"))
    packed = lambda table, place: table.groupBy("length", place).agg(F.collect_list("id").alias("ids"), F.flatten(F.collect_list("x")).alias("x"))
    blocks = packed(rows.join(sizes, "length").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")), "block")
    sheets = packed(asked.join(asked_sizes, "length").withColumn("sheet", F.pmod(F.xxhash64("id"), "sheets").cast("int")), "sheet")
    each = sheets.join(sizes, "length").select("length", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("ids").alias("query_ids"), F.col("x").alias("queries"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            ids, x, query_ids, queries = (part.column(c).flatten().to_numpy() for c in ("ids", "x", "query_ids", "queries"))
            query, row, score = _search(ids, x.reshape(len(ids), -1).astype(float), query_ids, queries.reshape(len(query_ids), -1).astype(float), k)
            yield pa.record_batch({"query_id": query_ids[query], id_col: ids[row], "score": score.astype(np.int64)})

    found = each.join(blocks, ["length", "block"]).select("ids", "x", "query_ids", "queries").mapInArrow(search, f"query_id long, `{id_col}` long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
