"""Splits, folds, samples and class statistics.

Randomness is ``md5(seed:id)``: reproducible on every run and partitioning. Exact per-class
counts need ranks within a class; those come from ``global_rank`` with the class as a group,
so a binary label never funnels half the data into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskflow.functions.columns import seeded_unit
from riskflow.functions.ordering import global_rank


def temporal_split(df: DataFrame, ts: str = "intime", key: str = "stay_id",
                   cuts: tuple[float, float] = (0.70, 0.85)) -> DataFrame:
    """Chronological split: the first floor(.70 n) rows by (ts, key) are train, up to
    floor(.85 n) val, the rest test (products in double precision). ``key`` is unique; only
    it and ``ts`` are sorted."""
    ranked = df.join(global_rank(df.select(ts, key), [ts, key], "position").select(key, "position"), key) \
        .select(*df.columns, "position")
    n = df.count()
    n_train, n_val = int(cuts[0] * n), int(cuts[1] * n)
    split = (F.when(F.col("position") <= n_train, F.lit("train"))
             .when(F.col("position") <= n_val, F.lit("val")).otherwise(F.lit("test")))
    return ranked.withColumn("split", split)


def _rank_by_seed(df: DataFrame, label: str, key: str, seed: int) -> DataFrame:
    u = df.withColumn("__u", seeded_unit(seed, key))
    return global_rank(u, ["__u", key], "__rank", partition_by=[label])


def stratified_split(df: DataFrame, label: str = "label", key: str = "stay_id",
                     test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Exactly floor(share * m + 0.5) test rows within each label value of m rows."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("__m"))
    ranked = _rank_by_seed(df, label, key, seed)
    # One row per label value: a tiny table.
    j = ranked.join(F.broadcast(counts), label)
    k = F.floor(F.lit(test_share) * F.col("__m") + F.lit(0.5))
    return j.withColumn("split", F.when(F.col("__rank") <= k, F.lit("test")).otherwise(F.lit("train"))) \
        .drop("__u", "__rank", "__m")


def stratified_folds(df: DataFrame, label: str = "label", key: str = "stay_id", k: int = 5,
                     seed: int = 42) -> DataFrame:
    """Fold 0..k-1 by seeded rank within each label, so fold sizes per label differ by <= 1."""
    ranked = _rank_by_seed(df, label, key, seed)
    return ranked.withColumn("fold", ((F.col("__rank") - 1) % k).cast("int")).drop("__u", "__rank")


def seeded_sample(df: DataFrame, n: int, key: str = "stay_id", seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) distinct rows: the n smallest seeded hashes (a bounded top-k)."""
    return df.withColumn("__u", seeded_unit(seed, key)).orderBy("__u", key).limit(n).drop("__u")


def bootstrap_draws(df: DataFrame, reps: int = 3, size: int = 200, key: str = "stay_id",
                    seed: int = 42) -> DataFrame:
    """``reps`` resamples of min(size, rows) draws with replacement.

    Rows get positions 1..N; each (rep, draw) hashes to a position. The draw table has
    reps * size rows, so it is broadcast onto the ranked rows.
    """
    ranked = global_rank(df.select(key), [key], "__pos")
    n = df.count()
    m = min(size, n)
    spark = df.sparkSession
    if m == 0:
        return spark.createDataFrame([], T.StructType([T.StructField("rep", T.IntegerType()),
                                                       T.StructField("draw", T.IntegerType()),
                                                       T.StructField(key, df.schema[key].dataType)]))
    draws = spark.range(reps * m).select(
        (F.col("id") / m).cast("int").alias("rep"), (F.col("id") % m).cast("int").alias("draw"))
    draws = draws.withColumn("__pos", (F.floor(seeded_unit(seed, "rep", "draw") * n) + 1).cast("long"))
    return ranked.join(F.broadcast(draws), "__pos").select("rep", "draw", key)


def class_balance(df: DataFrame, split: str = "split", label: str = "label") -> DataFrame:
    """Rows, positives, negatives and prevalence per split and for 'all'."""
    def agg(frame, key):
        return frame.groupBy(key).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("positives"),
            F.count_if(F.col(label) == 0).alias("negatives"))

    per = agg(df, split)
    total = agg(df.withColumn("__all", F.lit("all")), "__all").withColumnRenamed("__all", split)
    out = per.unionByName(total)
    return out.withColumn("prevalence", F.col("positives") / F.col("rows"))


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Per label: count, balanced weight n / (2 count) and positive weight negatives / positives."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    tot = df.agg(F.count(F.lit(1)).alias("__n"), F.count_if(F.col(label) == 1).alias("__p"),
                 F.count_if(F.col(label) == 0).alias("__q"))
    # ``tot`` is a single aggregate row; the join key is a constant so the plan stays an equi-join.
    j = counts.withColumn("__k", F.lit(1)).join(F.broadcast(tot.withColumn("__k", F.lit(1))), "__k")
    return j.select(
        F.col(label).cast("int").alias(label), "count",
        (F.col("__n") / (2.0 * F.col("count"))).alias("balanced_weight"),
        F.when(F.col("__p") > 0, F.col("__q") / F.col("__p")).alias("pos_weight"))
