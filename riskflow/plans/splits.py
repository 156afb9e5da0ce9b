"""Splits, samples and class statistics of the feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions.lineage import reuse
from riskflow.operators import sampling as S
from riskflow.plans.extraction import feature_matrix


def matrix_with_split(spark: SparkSession, root: str) -> DataFrame:
    """Feature matrix with its chronological position and split.

    The matrix is materialised before ranking: ranking counts it, and callers reuse it for
    fitted statistics and the final projection."""
    return reuse(spark, ("matrix_with_split", root), lambda: S.temporal_split(feature_matrix(spark, root)))


def split_rows(spark: SparkSession, root: str, split: str) -> DataFrame:
    return matrix_with_split(spark, root).where(F.col("split") == split)


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    return matrix_with_split(spark, root).select("stay_id", "position", "split")


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return S.class_balance(matrix_with_split(spark, root))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    fm = feature_matrix(spark, root).select("stay_id", "label")
    return S.stratified_split(fm).select("stay_id", "label", "split")


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    train = split_rows(spark, root, "train").select("stay_id", "label")
    return S.stratified_folds(train).select("stay_id", "label", "fold")


def seeded_sample(spark: SparkSession, root: str, n: int = 2000) -> DataFrame:
    return S.seeded_sample(feature_matrix(spark, root).select("stay_id"), n)


def bootstrap_draws(spark: SparkSession, root: str) -> DataFrame:
    return S.bootstrap_draws(split_rows(spark, root, "test").select("stay_id"))


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return S.class_weights(split_rows(spark, root, "train").select("label"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _split_sql() -> str:
    from riskflow.plans.extraction import HORIZON_LABELS_SQL
    return f"""
WITH l AS ({HORIZON_LABELS_SQL}),
r AS (SELECT stay_id, label, row_number() OVER (ORDER BY intime, stay_id) AS position, count(*) OVER () AS n FROM l)
SELECT stay_id, label, position,
       CASE WHEN position <= floor(0.70 * n) THEN 'train' WHEN position <= floor(0.85 * n) THEN 'val'
            ELSE 'test' END AS split
FROM r
"""


TEMPORAL_SPLIT_SQL = f"SELECT stay_id, position, split FROM ({_split_sql()})"

CLASS_BALANCE_SQL = f"""
WITH s AS ({_split_sql()}),
g AS (SELECT split, label FROM s UNION ALL SELECT 'all' AS split, label FROM s)
SELECT split, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 0) AS negatives, count(*) FILTER (WHERE label = 1) / count(*) AS prevalence
FROM g GROUP BY split
"""

CLASS_WEIGHTS_SQL = f"""
WITH t AS (SELECT label FROM ({_split_sql()}) WHERE split = 'train'),
c AS (SELECT label, count(*) AS count FROM t GROUP BY label),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS q FROM t)
SELECT c.label, c.count, tot.n / (2.0 * c.count) AS balanced_weight,
       CASE WHEN tot.p > 0 THEN tot.q / tot.p END AS pos_weight
FROM c, tot
"""
