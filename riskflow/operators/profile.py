"""Profiling and data-quality reports over a wide table.

Statistics are computed in long form (column name, value) so one aggregation serves every
column; pairwise statistics use summed co-moment matrices (``functions.moments``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskflow.functions.moments import pairwise_sums, pearson
from riskflow.functions.quantiles import exact_quantiles

#: Standard deviations beyond which a Gaussian is zero in double precision.
_REACH = 39.0
NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC) and f.name not in exclude]


def long_values(df: DataFrame, cols: list[str], key: str = "stay_id") -> DataFrame:
    """(key, feature, value) with every listed column as a double; NaN read as NULL."""
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols]
    out = df.select(key, F.inline(F.array(*entries)))
    return out.withColumn("value", F.when(~F.isnan("value"), F.col("value")))


def missingness(df: DataFrame, top: int = 50) -> DataFrame:
    """Columns with missing cells: count and percent (2 dp), most missing first, top ``top``."""
    cols = df.columns
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).isNull().cast("long").alias("m")) for c in cols]
    long = df.select(F.inline(F.array(*entries)))
    agg = long.groupBy("feature").agg(F.sum("m").alias("missing_count"), F.count(F.lit(1)).alias("rows"))
    agg = agg.where(F.col("missing_count") > 0)
    top_rows = agg.orderBy(F.col("missing_count").desc(), "feature").limit(top)
    w = Window.orderBy(F.col("missing_count").desc(), "feature")
    return top_rows.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "missing_count",
                           F.round(100.0 * F.col("missing_count") / F.col("rows"), 2).alias("missing_pct"))


def profile_columns(df: DataFrame, key: str = "stay_id") -> DataFrame:
    """Type and count of every column; mean, std, min, quartiles, max of numeric ones;
    distinct, top and frequency of the others."""
    types = {f.name: f.dataType for f in df.schema.fields}
    num = [c for c in df.columns if isinstance(types[c], NUMERIC)]
    other = [c for c in df.columns if c not in num]
    spark = df.sparkSession
    parts = []
    if num:
        long = long_values(df, num, key="__k") if key not in num else \
            long_values(df.withColumn("__k", F.col(key)), num, key="__k")
        stats = long.groupBy("feature").agg(
            F.count("value").alias("count"), F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
        q = exact_quantiles(long, "feature", "value", [0.25, 0.5, 0.75])
        qw = q.groupBy("feature").agg(*[F.max(F.when(F.col("q") == v, F.col("quantile"))).alias(n)
                                        for v, n in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]])
        names = spark.createDataFrame([(c, types[c].simpleString()) for c in num], "feature string, dtype string")
        nstats = names.join(stats, "feature", "left").join(qw, "feature", "left").select(
            "feature", "dtype", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min", "p25", "p50",
            "p75", "max", F.lit(None).cast("long").alias("distinct"), F.lit(None).cast("string").alias("top"),
            F.lit(None).cast("long").alias("freq"))
        parts.append(nstats)
    for c in other:
        vals = df.select(F.col(c).alias("v")).where(F.col("v").isNotNull())
        counts = vals.groupBy("v").agg(F.count(F.lit(1)).alias("f"))
        s = counts.agg(F.count(F.lit(1)).alias("distinct"), F.sum("f").alias("count"),
                       F.min_by(F.col("v").cast("string"), F.struct(-F.col("f"), F.col("v"))).alias("top"),
                       F.max("f").alias("freq"))
        parts.append(s.select(
            F.lit(c).alias("feature"), F.lit(types[c].simpleString()).alias("dtype"),
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            *[F.lit(None).cast("double").alias(x) for x in ["mean", "std", "min", "p25", "p50", "p75", "max"]],
            F.col("distinct").cast("long"), "top", F.col("freq").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _pairs_frame(df: DataFrame, names: list[str], exprs) -> DataFrame:
    spark = df.sparkSession
    idx = spark.createDataFrame(list(enumerate(names)), "i int, name string")
    r = pearson(pairwise_sums(df, exprs))
    r = r.join(F.broadcast(idx.withColumnRenamed("i", "a").withColumnRenamed("name", "feature_a")), "a") \
        .join(F.broadcast(idx.withColumnRenamed("i", "b").withColumnRenamed("name", "feature_b")), "b")
    return r


def nullity_correlation(df: DataFrame) -> DataFrame:
    """Pearson r between missingness indicators of columns whose missingness varies."""
    cols = df.columns
    stats = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols], F.count(F.lit(1)).alias("__n")).collect()[0]
    n = stats["__n"]
    varying = sorted(c for c in cols if 0 < stats[c] < n)
    if len(varying) < 2:
        return df.sparkSession.createDataFrame([], "feature_a string, feature_b string, r double")
    r = _pairs_frame(df, varying, [F.col(c).isNull().cast("double") for c in varying])
    return r.where(F.col("feature_a") < F.col("feature_b")).select("feature_a", "feature_b", "r")


def correlation_matrix(df: DataFrame, top: int = 25) -> DataFrame:
    """Pairwise-complete Pearson among the ``top`` numeric columns with the largest sum of |r|."""
    cols = numeric_columns(df)
    r = _pairs_frame(df, cols, [F.col(c) for c in cols])
    score = r.groupBy("feature_a").agg(F.sum(F.coalesce(F.abs("r"), F.lit(0.0))).alias("s"))
    keep = score.orderBy(F.col("s").desc(), "feature_a").limit(top).select("feature_a")
    kept = r.join(keep, "feature_a", "left_semi") \
        .join(keep.withColumnRenamed("feature_a", "feature_b"), "feature_b", "left_semi")
    return kept.select("feature_a", "feature_b",
                       F.when(F.col("feature_a") == F.col("feature_b"),
                              F.when(F.col("r").isNotNull(), F.lit(1.0))).otherwise(F.col("r")).alias("r"))


def _most_complete(df: DataFrame, top: int, exclude=("stay_id",)) -> list[str]:
    cols = numeric_columns(df, exclude)
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in cols]).collect()[0]
    return sorted(cols, key=lambda c: (-counts[c], c))[:top]


def histograms(df: DataFrame, bins: int = 40, top: int = 24) -> DataFrame:
    """Equal-width histograms of the ``top`` most complete numeric columns."""
    cols = _most_complete(df, top)
    long = long_values(df.withColumn("__k", F.lit(0)), cols, key="__k").where(F.col("value").isNotNull())
    rng = long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    # One row per histogrammed column.
    j = long.join(F.broadcast(rng), "feature")
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    x = F.col("value")
    k0 = F.floor((x - F.col("lo")) / w).cast("int")
    edge = lambda k: F.col("lo") + k * w
    k = F.when(x < edge(k0), k0 - 1).when(x >= edge(k0 + 1), k0 + 1).otherwise(k0)
    k = F.when(F.col("hi") == F.col("lo"), F.lit(0)).when(k > bins - 1, F.lit(bins - 1)) \
        .when(k < 0, F.lit(0)).otherwise(k)
    agg = j.withColumn("bin", k).groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("count"), F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    w2 = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return agg.select("feature", F.col("bin").cast("int"), (F.col("lo") + F.col("bin") * w2).alias("bin_start"),
                      (F.col("lo") + (F.col("bin") + 1) * w2).alias("bin_end"), "count")


def density(df: DataFrame, points: int = 200, top: int = 24) -> DataFrame:
    """Gaussian KDE (Scott bandwidth s * m^(-1/5)) on an even grid from min to max.

    A task adds up the kernels of its distinct values in NumPy, each at the grid points that it reaches in double
    precision, and returns one partial sum per column and point.
    """
    cols = _most_complete(df, top)
    long = long_values(df.withColumn("__k", F.lit(0)), cols, key="__k").where(F.col("value").isNotNull())
    stats = long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                        F.count(F.lit(1)).alias("m"), F.stddev_samp("value").alias("s")) \
        .where((F.col("m") >= 2) & (F.col("hi") > F.col("lo")) & (F.col("s") > 0)).collect()
    grids = {r.feature: (np.linspace(r.lo, r.hi, points), r.s * r.m ** -0.2, r.m) for r in stats}

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = {name: np.zeros(points) for name in grids}
        for batch in batches:
            for name, (grid, h, m) in grids.items():
                values = batch[name].to_numpy(dtype="float64", na_value=np.nan)
                values, counts = np.unique(values[~np.isnan(values)], return_counts=True)
                reach = np.searchsorted(values, [grid - _REACH * h, grid + _REACH * h])
                for i, (start, end) in enumerate(reach.T):
                    total[name][i] += counts[start:end] @ np.exp(-((grid[i] - values[start:end]) / h) ** 2 / 2)
        for name, (grid, h, m) in grids.items():
            yield pd.DataFrame({"feature": name, "point": np.arange(points, dtype="int32"), "x": grid,
                                "density": total[name] / (m * h * np.sqrt(2 * np.pi))})

    names = [c for c in cols if c in grids]
    return df.select(*[F.col(c).cast("double").alias(c) for c in names]) \
        .mapInPandas(add, "feature string, point int, x double, density double") \
        .groupBy("feature", "point", "x").agg(F.sum("density").alias("density"))


LABEL_NAMES = ["target", "label", "outcome", "event", "deteriorated"]


def label_candidates(df: DataFrame, names=LABEL_NAMES, max_distinct: int = 5, fallback: int = 3) -> DataFrame:
    """Value counts (NULL as its own value) of label-like columns."""
    cands = [c for c in df.columns if c.lower() in names]
    if not cands:
        # Distinct values per column in long form: one shuffle on (column, value), with no
        # per-column expansion of the rows.
        entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in df.columns]
        d = {r["feature"]: r["n"] for r in df.select(F.inline(F.array(*entries))).where(F.col("value").isNotNull())
             .distinct().groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}
        cands = [c for c in df.columns if d.get(c, 0) <= max_distinct][:fallback]
    spark = df.sparkSession
    if not cands:
        return spark.createDataFrame([], "feature string, value string, count bigint")
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in cands]
    return df.select(F.inline(F.array(*entries))).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("count"))


def leakage_audit(df: DataFrame, label: str = "label") -> DataFrame:
    """Per column: equals the label on every row (NULL-safe), and name-based hints of
    information unavailable at prediction time."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [c for c in df.columns if c != label]

    def same(c):
        if isinstance(types[c], NUMERIC):
            return F.col(c).cast("double").eqNullSafe(F.col(label).cast("double"))
        return F.col(c).cast("string").eqNullSafe(F.col(label).cast("string"))

    eq = df.agg(*[F.coalesce(F.bool_and(same(c)), F.lit(True)).alias(c) for c in cols]).collect()[0]
    rows = []
    for c in cols:
        n = c.lower()
        los = "los" in n and "day" in n
        fut = any(t in n for t in ["future", "after", "next", "post", "until"])
        agg = any(t in n for t in ["_max", "max_", "_min", "min_", "_mean", "mean_"])
        e = bool(eq[c])
        rows.append((c, e, los, fut, agg, e or los or fut or agg))
    return df.sparkSession.createDataFrame(
        rows, "feature string, equals_label boolean, los_days_flag boolean, future_flag boolean, "
              "aggregate_flag boolean, flagged boolean")
