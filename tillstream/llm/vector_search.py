"""Exact top-k search by inner product, exhaustive and term at a time.

A vector is a sparse row of terms (its components that are not 0) with whole-number weights. Candidates are packed into
blocks with an inverted index: for each term, which rows hold it and how heavily. Queries come in blocks, too. A query
block adds up its scores in one dense array, one term after another, and keeps the best k of each query; the best
of all candidate blocks are merged at the end. Nothing is pruned, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Candidates in a block, and queries scored at a time; the dense array has a score for each pair.
CANDIDATES, QUERIES = 8192, 32


def scaled_components(vector: Column | str, factor: int = 256) -> Column:
    """floor(factor * x) of each component x; null for vectors that are null or hold a null or non-finite component."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    doubles = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, F.transform(doubles, lambda x: F.floor(x * factor)))


def _matrix(rows: pa.Array) -> np.ndarray:
    """Rows of weights, one column for each term; shorter vectors end in zeros."""
    lengths = rows.value_lengths().to_numpy()
    out = np.zeros((len(rows), int(lengths.max(initial=0))), dtype=np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = rows.flatten().to_numpy()
    return out


def _exact_type(queries: np.ndarray, candidates: np.ndarray) -> type:
    """The fastest type of number that holds all scores exactly."""
    largest = queries.shape[1] * max(map(abs, (int(queries.min(initial=0)), int(queries.max(initial=0)))))
    largest *= max(map(abs, (int(candidates.min(initial=0)), int(candidates.max(initial=0)))))
    return float if largest < 1 << 53 else np.int64 if largest < 1 << 63 else object


def _score(queries: np.ndarray, postings: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """Scores of all candidates for each query, added up term by term."""
    scores = np.zeros((len(queries), size), queries.dtype)
    for weights, (rows, values) in zip(queries.T, postings, strict=False):
        users = np.flatnonzero(weights)
        if len(users) == len(queries) and len(rows) == size:
            scores += np.multiply.outer(weights, values)
        elif len(users) and len(rows):
            scores[np.ix_(users, rows)] += np.multiply.outer(weights[users], values)
    return scores


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, candidate) places of the k highest scores of each row and all that tie with the last of them, by smaller id."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
        rows, columns = np.nonzero(scores >= np.maximum(least, -np.finfo(float).max)[:, None])
    else:
        rows, columns = np.nonzero(np.isfinite(scores))
    order = np.lexsort((ids[columns], -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[rank < k], columns[rank < k]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", weights: str = "weights") -> DataFrame:
    """For each query its k rows of highest inner product: query_id, rank (from 1), <key>, score.

    Queries are the rows for which `is_query` holds; candidates are all rows but those with the query's own key. Ties go
    to the smaller key. Keys are whole numbers. Rows with a null key or null weights take no part. A repeated row is a
    candidate each time, but asks once; different vectors of one key ask separately. Scores beyond 64 bits rank rightly
    and are given as the nearest 64-bit number.
    """
    usable = vectors.select(F.col(key).cast("long").alias("id"), F.col(weights).cast("array<long>").alias("weights"), F.coalesce(is_query, F.lit(False)).alias("asks")).where("id is not null and weights is not null")
    count = usable.count()
    blocks = -(-count // CANDIDATES) or 1
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    candidates = usable.select(block.alias("block"), "id", "weights")
    asking = usable.where("asks").withColumn("vector", F.xxhash64("weights")).dropDuplicates(["id", "vector"])
    queries = asking.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "vector", "weights")

    def search(own: pa.Table, asked: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = own["id"].to_numpy()
        matrix = _matrix(own["weights"].combine_chunks())
        columns = [(np.flatnonzero(column), column[column != 0]) for column in matrix.T]
        postings = {}
        for batch in asked:
            for start in range(0, batch.num_rows, QUERIES):
                part = batch.slice(start, QUERIES)
                names, weights = part["id"].to_numpy(), _matrix(part["weights"])
                kind = _exact_type(weights, matrix)
                if kind not in postings:
                    postings[kind] = [(rows, values.astype(kind)) for rows, values in columns]
                scores = _score(weights.astype(kind), postings[kind], len(ids))
                # Numbers that doubles can't hold are compared by their order.
                order = scores if kind is float else np.unique(scores, return_inverse=True)[1].reshape(scores.shape).astype(float)
                order = np.where(names[:, None] == ids, -np.inf, order)
                rows, found = _best(order, ids, k)
                best = [min(max(int(score), -(1 << 63)), (1 << 63) - 1) for score in scores[rows, found]]
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(rows)), part["vector"].take(pa.array(rows)), pa.array(ids[found]), pa.array(best, pa.int64())], ["query_id", "vector", "id", "score"]
                )

    def search_block(own: pa.Table, asked: pa.Table) -> pa.Table:
        schema = pa.schema({"query_id": pa.int64(), "vector": pa.int64(), "id": pa.int64(), "score": pa.int64()})
        return pa.Table.from_batches(search(own, asked.to_batches()) if own.num_rows else [], schema)

    found = candidates.groupBy("block").cogroup(queries.groupBy("block")).applyInArrow(search_block, "query_id long, vector long, id long, score long")
    order = Window.partitionBy("query_id", "vector").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
