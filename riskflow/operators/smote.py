"""SMOTE oversampling (Chawla et al., 2002) with an exact, blocked neighbour search.

Exact k-nearest neighbours among the minority rows: rows are hashed into blocks, every
(query block, candidate block) pair meets in one ``applyInPandas`` group, where NumPy
computes the distances and keeps only each query's k best candidates. Only k rows per
query and block leave a task (never all pairs), and a final merge keeps the k best per
query. Synthetic rows are then drawn from a ``spark.range`` of the needed size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions.columns import seeded_unit
from riskflow.functions.ordering import global_rank

BLOCK_ROWS = 20_000
#: Distances that a task computes at once (32 MB).
STRIP_CELLS = 1 << 22


def _block_topk(k: int):
    """Search of one block for the k nearest rows of another, in strips, so that a task holds few distances at a time."""
    def run(key, q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        found = {"qid": [np.zeros(0, "int64")], "nid": [np.zeros(0, "int64")], "d2": [np.zeros(0)]}
        if len(q) and len(c):
            c = c.sort_values("ci")
            xc, cid = np.stack(c["cf"].to_numpy()).astype("float64"), c["ci"].to_numpy()
            for start in range(0, len(q), max(1, STRIP_CELLS // len(c))):
                part = q.iloc[start:start + max(1, STRIP_CELLS // len(c))]
                xq, qid = np.stack(part["qf"].to_numpy()).astype("float64"), part["qi"].to_numpy()
                d2 = np.maximum((xq * xq).sum(1)[:, None] + (xc * xc).sum(1)[None, :] - 2.0 * xq @ xc.T, 0.0)
                d2[qid[:, None] == cid[None, :]] = np.inf
                # Candidates are in the order of their ids, which a stable sort keeps among equal distances.
                nearest = np.argsort(d2, axis=1, kind="stable")[:, :k]
                best = np.take_along_axis(d2, nearest, axis=1)
                row, column = np.nonzero(np.isfinite(best))
                for name, values in (("qid", qid[row]), ("nid", cid[nearest[row, column]]), ("d2", best[row, column])):
                    found[name].append(values)
        return pd.DataFrame({name: np.concatenate(values) for name, values in found.items()})
    return run


def nearest_neighbours(rows: DataFrame, k: int, key: str = "stay_id", features: str = "features",
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(qid, nid, rank) for each row's k nearest other rows by Euclidean distance, ties by id."""
    n = rows.count()
    blocks = max(1, math.ceil(n / block_rows))
    base = rows.select(F.col(key).alias("id"), F.col(features).alias("features"),
                       (F.abs(F.xxhash64(key)) % blocks).cast("int").alias("blk"))
    grid = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    queries = base.select(F.col("id").alias("qi"), F.col("features").alias("qf"), F.col("blk").alias("qb"),
                          grid.alias("cb"))
    cands = base.select(F.col("id").alias("ci"), F.col("features").alias("cf"), F.col("blk").alias("cb"),
                        grid.alias("qb"))
    partial = queries.groupBy("qb", "cb").cogroup(cands.groupBy("qb", "cb")).applyInPandas(
        _block_topk(k), "qid long, nid long, d2 double")
    from pyspark.sql import Window
    w = Window.partitionBy("qid").orderBy("d2", "nid")
    return partial.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def smote(train: DataFrame, k: int = 5, seed: int = 42, key: str = "stay_id", label: str = "label",
          features: str = "features") -> DataFrame:
    """Every training row plus synthetic minority rows x + u (y - x) until the labels balance."""
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        raise ValueError("SMOTE needs both labels in the training rows")
    minority = min(counts, key=lambda v: (counts[v], v))
    majority = max(counts, key=lambda v: (counts[v], -v))
    m = counts[minority]
    if m < 2:
        raise ValueError("SMOTE needs at least two minority rows")
    need = counts[majority] - m
    k = min(k, m - 1)
    originals = train.select(key, F.lit(False).alias("synthetic"), F.col(label).cast("int").alias(label),
                             F.lit(None).cast("long").alias("source_id"),
                             F.lit(None).cast("long").alias("neighbour_id"), features)
    if need == 0:
        return originals
    mino = train.where(F.col(label) == minority).select(key, features)
    nn = nearest_neighbours(mino, k, key, features)
    lists = nn.groupBy("qid").agg(F.sort_array(F.collect_list(F.struct("rank", "nid"))).alias("nbrs"))
    ranked = global_rank(mino.select(key), [key], "__pos")
    spark = train.sparkSession
    draws = spark.range(need).select(F.col("id").alias("j"), ((F.col("id") % m) + 1).alias("__pos"))
    draws = draws.withColumn("__u", seeded_unit(seed, "j")).withColumn("__v", seeded_unit(seed + 1, "j"))
    src = draws.join(ranked, "__pos").withColumnRenamed(key, "source_id")
    src = src.join(lists, src["source_id"] == lists["qid"]).drop("qid")
    src = src.withColumn("neighbour_id", F.element_at(
        "nbrs", (F.floor(F.col("__v") * F.size("nbrs")) + 1).cast("int"))["nid"])
    xs = mino.select(F.col(key).alias("source_id"), F.col(features).alias("__x"))
    ys = mino.select(F.col(key).alias("neighbour_id"), F.col(features).alias("__y"))
    syn = src.join(xs, "source_id").join(ys, "neighbour_id")
    vec = F.zip_with("__x", "__y", lambda a, b: a + F.col("__u") * (b - a))
    synthetic = syn.select(F.lit(None).cast("long").alias(key), F.lit(True).alias("synthetic"),
                           F.lit(int(minority)).alias(label), "source_id", "neighbour_id", vec.alias(features))
    return originals.unionByName(synthetic)
