"""Pairwise-complete co-moments of many columns in one pass.

Each Arrow batch is turned into a NumPy matrix and reduced to K x K sums (pair counts,
sums, sums of squares and cross products over rows where both columns are present); the
per-batch matrices are then summed by Spark. Output is sized by the number of column pairs,
never by the rows, so wide correlation matrices need no pairwise self-join. Values are counted from
the smallest of their column: sums stay small where the mean is large against the spread, and a
constant column sums to exactly zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR_SCHEMA = "a int, b int, n double, sa double, sb double, saa double, sbb double, sab double"


def _pair_sums(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros((k, k)); sa = np.zeros((k, k)); saa = np.zeros((k, k)); sab = np.zeros((k, k))
        seen = False
        for pdf in batches:
            if len(pdf) == 0:
                continue
            seen = True
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            m = (~np.isnan(x)).astype("float64")
            x0 = np.where(m > 0, x, 0.0)
            n += m.T @ m
            sa += x0.T @ m
            saa += (x0 * x0).T @ m
            sab += x0.T @ x0
        if not seen:
            return
        a, b = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({
            "a": a.ravel().astype("int32"), "b": b.ravel().astype("int32"), "n": n.ravel(),
            "sa": sa.ravel(), "sb": sa.T.ravel(), "saa": saa.ravel(), "sbb": saa.T.ravel(),
            "sab": sab.ravel()})
    return run


def pairwise_sums(df: DataFrame, cols: list[Column]) -> DataFrame:
    """Co-moments, counted from each column's minimum, for every ordered pair (a, b) of the given numeric expressions."""
    k = len(cols)
    narrow = df.select(*[F.nanvl(c.cast("double"), F.lit(None)).alias(f"c{i}") for i, c in enumerate(cols)])
    least = narrow.agg(*[F.min(c).alias(c) for c in narrow.columns]).first()
    narrow = narrow.select(*[(F.col(c) - F.lit(least[c])).alias(c) if least[c] else F.col(c) for c in narrow.columns])
    parts = narrow.mapInPandas(_pair_sums(k), PAIR_SCHEMA)
    return parts.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ["n", "sa", "sb", "saa", "sbb", "sab"]])


def pearson(sums: DataFrame) -> DataFrame:
    """r from summed co-moments; NULL when undefined (under two rows or no variance)."""
    n = F.col("n")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    va = F.col("saa") - F.col("sa") * F.col("sa") / n
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    # What is left of equal values after rounding is not variance.
    ok = (n >= 2) & (va > 1e-12 * F.col("saa")) & (vb > 1e-12 * F.col("sbb"))
    r = F.when(ok, cov / F.sqrt(va * vb))
    r = F.when(r > 1, F.lit(1.0)).when(r < -1, F.lit(-1.0)).otherwise(r)
    return sums.select("a", "b", "n", r.alias("r"))
