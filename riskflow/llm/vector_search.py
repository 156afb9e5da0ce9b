"""Nearest neighbours by inner product over randomly rotated one-bit codes.

Each vector is scaled to length one, rotated by a random orthogonal matrix and reduced to the signs
of its components, plus two numbers: its length and the inner product of the unit vector with its
own code. From the signs and these numbers a query estimates its inner product with every vector,
with an error that shrinks as one over the square root of the dimension. Only vectors whose upper
error bound reaches the query's best results so far are compared in full.

Rows and queries are dealt to blocks of bounded size, and each task searches one block of rows for
one block of queries, so no task or broadcast grows with the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskflow.sources.tables import read_table

NEIGHBOURS = 20
#: Rows and queries of one task.
BLOCK_ROWS = 16384
BLOCK_QUERIES = 2048
#: Half-width of the error bound in standard deviations of the estimate.
BOUND = 3.0
#: Rows whose estimates are turned into results before the next rows are judged.
_STRIDE = 2048


def rotation(dimension: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix, the same wherever it is made."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, length, and inner product of the unit vector with its code, per vector."""
    length = np.linalg.norm(vectors, axis=1)
    turned = vectors / length[:, None] @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), length, np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def estimate(codes: np.ndarray, length: np.ndarray, own: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of all queries with all coded vectors, and the bound on their error."""
    d = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=d).astype(np.float32) * 2 - 1
    turned = (queries @ rotation(d)).astype(np.float32)
    estimates = turned @ signs.T / np.float32(np.sqrt(d)) * (length / own).astype(np.float32)
    spread = np.sqrt(np.maximum(1 - own ** 2, 0) / own ** 2 / max(d - 1, 1))
    return estimates, BOUND * np.linalg.norm(queries, axis=1)[:, None] * length * spread + 1e-5 * length


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors of largest inner product for every query, in double precision.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1), ``vec_id``,
    ``score``; ties go to the smaller vec_id. A query does not find rows of its own id. Rows with a null id,
    and vectors that are null, empty, all zero, or hold null or non-finite components, take no part.
    Vectors are compared with those of equal dimension. Repeated rows of one id and vector count once.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    row_blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    block = F.xxhash64("vec_id", "embedding")
    rows = vectors.withColumn("rows", F.pmod(block, F.lit(row_blocks))) \
        .withColumn("queries", F.explode(F.expr(f"sequence(0L, {query_blocks - 1}L)")))
    asked = queries.withColumn("queries", F.pmod(block, F.lit(query_blocks))) \
        .withColumn("rows", F.explode(F.expr(f"sequence(0L, {row_blocks - 1}L)")))
    keys = ["dimension", "rows", "queries"]

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        return _search_block(rows, asked, k)

    found = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def _usable(vectors: DataFrame) -> DataFrame:
    """Distinct rows whose vectors have a direction."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")) \
        .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).distinct() \
        .withColumn("dimension", F.size("embedding"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order, and their vectors."""
    ids = table["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return ids[order], values.reshape(len(ids), -1)[order]


def _search_block(rows: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    if not rows.num_rows or not asked.num_rows:
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                         "score": pa.array([], pa.float64())})
    ids, vectors = _matrix(rows)
    query_ids, queries = _matrix(asked)
    codes = encode(vectors)
    best_scores = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    for start in range(0, len(ids), _STRIDE):
        part = slice(start, start + _STRIDE)
        estimates, bound = estimate(*(c[part] for c in codes), queries)
        hopeful = (estimates + bound >= best_scores[:, -1:]) & (ids[part][None, :] != query_ids[:, None])
        # The first rows have no results to beat: their best lower bounds set the mark.
        if k < estimates.shape[1]:
            low = np.where(hopeful, estimates - bound, -np.inf)
            mark = -np.partition(-low, k - 1, axis=1)[:, k - 1]
            hopeful &= estimates + bound >= mark[:, None]
        for q, hits in enumerate(hopeful):
            at = start + np.flatnonzero(hits)
            if len(at):
                scores = np.concatenate((best_scores[q], (vectors[at] * queries[q]).sum(axis=1)))
                names = np.concatenate((best_ids[q], ids[at]))
                top = np.lexsort((names, -scores))[:k]
                best_scores[q], best_ids[q] = scores[top], names[top]
    found = np.isfinite(best_scores)
    return pa.table({"query_id": np.repeat(query_ids, found.sum(axis=1)), "vec_id": best_ids[found],
                     "score": best_scores[found]})


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Neighbours of every twentieth vector of ``embeddings`` under ``root`` among all others."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
