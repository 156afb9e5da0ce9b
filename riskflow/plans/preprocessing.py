"""Preprocessing of the feature matrix: roles, fitted statistics, model-ready matrix."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions.lineage import keep, materialize
from riskflow.functions.stages import shared_folder
from riskflow.operators import preprocess as PP
from riskflow.operators.profile import NUMERIC
from riskflow.plans.splits import matrix_with_split

TRAIN_SPLIT = "train"


def _train():
    return F.col("split") == TRAIN_SPLIT


def _fitted(spark: SparkSession, root: str) -> tuple[PP.PreprocessModel, DataFrame]:
    """The transform fitted on the training stays, once per session, with the matrix it was fitted on."""
    fm = matrix_with_split(spark, root)
    return keep(spark, "fitted_transform", root, lambda: PP.fit(fm, _train())), fm


def column_roles(spark: SparkSession, root: str) -> DataFrame:
    fm = matrix_with_split(spark, root)
    prepared = PP.with_model_inputs(fm)
    cols = PP.input_columns(prepared)
    roles = PP.infer_roles(prepared.where(_train()), cols)
    return spark.createDataFrame([(c, roles[c]) for c in cols], "feature string, role string")


def sparse_column_drop(spark: SparkSession, root: str, max_missing: float = 0.9,
                       prefixes: tuple[str, ...] = ("temp_c_",)) -> DataFrame:
    fm = matrix_with_split(spark, root)
    cols = [c for c in fm.columns if c not in ("stay_id", "intime", "label", "split", "position")]
    row = fm.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).collect()[0]
    n = row["__n"]
    rows = []
    for c in cols:
        share = row[c] / n if n else None
        rows.append((c, share, bool((share is not None and share >= max_missing) or c.startswith(prefixes))))
    return spark.createDataFrame(rows, "feature string, missing_share double, dropped boolean")


def winsorize_upper(spark: SparkSession, root: str) -> DataFrame:
    fm = matrix_with_split(spark, root)
    cap = PP.quantile_of(fm.where(_train()), PP.CAP_COLUMN, PP.CAP_QUANTILE)
    x = F.col(PP.CAP_COLUMN)
    capped = x if cap is None else F.when(x > F.lit(cap), F.lit(cap)).otherwise(x)
    return fm.select("stay_id", "split", x.alias("vaso_max_rate"), capped.alias("vaso_max_rate_capped"),
                     F.lit(cap).cast("double").alias("cap"))


def median_impute(spark: SparkSession, root: str) -> DataFrame:
    fm = matrix_with_split(spark, root)
    types = {f.name: f.dataType for f in fm.schema.fields}
    cols = [c for c in fm.columns if c not in ("stay_id", "intime", "label", "split", "position")
            and isinstance(types[c], NUMERIC)]
    med = PP.median_of(fm.where(_train()), cols)
    nulls = fm.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).collect()[0]
    rows = [(c, med[c], int(nulls[c]) if med[c] is not None else 0) for c in cols]
    return spark.createDataFrame(rows, "feature string, median double, n_filled bigint")


def mode_impute(spark: SparkSession, root: str) -> DataFrame:
    fm = matrix_with_split(spark, root)
    prepared = PP.with_model_inputs(fm)
    train = prepared.where(_train())
    cols = PP.input_columns(prepared)
    roles = PP.infer_roles(train, cols)
    modes = PP.mode_of(train, [c for c in cols if roles[c] == "binary"])
    return spark.createDataFrame([(c, v, n) for c, (v, n) in modes.items()], "feature string, mode double, count bigint")


def standardize(spark: SparkSession, root: str) -> DataFrame:
    model, _ = _fitted(spark, root)
    cols = [c for c in model.inputs if model.roles[c] in ("continuous", "skewed")]
    return spark.createDataFrame([(c, model.means[c], model.scales[c]) for c in cols],
                                 "feature string, mean double, scale double")


def variance_filter(spark: SparkSession, root: str) -> DataFrame:
    model, _ = _fitted(spark, root)
    kept = set(model.variance_kept)
    return spark.createDataFrame([(c, i, model.variances[c], c in kept) for i, c in enumerate(model.ordered)],
                                 "feature string, position int, variance double, kept boolean")


def correlation_filter(spark: SparkSession, root: str) -> DataFrame:
    model, _ = _fitted(spark, root)
    return spark.createDataFrame(
        [(c, i, model.first_match[c] is None, model.first_match[c]) for i, c in enumerate(model.variance_kept)],
        "feature string, position int, kept boolean, first_match string")


def preprocess_fit_apply(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready matrix in long form: (stay_id, split, label, position, feature, value)."""
    model, fm = _fitted(spark, root)
    return model.transform_long(fm)


def matrix_sanity(spark: SparkSession, root: str) -> DataFrame:
    long = preprocess_fit_apply(spark, root)
    bad = F.col("value").isNull() | F.isnan("value")
    v = F.when(~bad, F.col("value"))
    return long.groupBy("split").agg(
        F.count_distinct("stay_id").alias("rows"), F.count(F.lit(1)).alias("cells"),
        F.count_if(bad).alias("null_cells"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("std"))


def store_matrix(long: DataFrame, features: list[str], path: str) -> DataFrame:
    """Write the long matrix partitioned by split and the ordered (position, feature) list as
    CSV with a header; return the rows read back from storage."""
    spark = long.sparkSession
    long.write.mode("errorifexists").partitionBy("split").parquet(f"{path}/matrix")
    spark.createDataFrame(list(enumerate(features)), "position int, feature string") \
        .coalesce(1).write.mode("errorifexists").option("header", True).csv(f"{path}/features")
    back = spark.read.parquet(f"{path}/matrix")
    return back.select("stay_id", "split", "label", "position", "feature", "value")


def matrix_store(spark: SparkSession, root: str) -> DataFrame:
    """Store the model-ready matrix in a new folder under the session's shared folder
    and return it as read back."""
    model, fm = _fitted(spark, root)
    return store_matrix(model.transform_long(fm), model.kept, f"{shared_folder(spark)}/matrix-store-{uuid.uuid4().hex}")


def run_preprocessing(spark: SparkSession, root: str, out: str) -> PP.PreprocessModel:
    """Fit on training stays, save the fitted state, and write the model-ready matrix by split
    with its ordered feature list."""
    model, fm = _fitted(spark, root)
    model.save(spark, f"{out}/state")
    store_matrix(materialize(model.transform_long(fm)), model.kept, out)
    return model


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _winsorize_sql() -> str:
    from riskflow.plans.extraction import VASOPRESSOR_FEATURES_SQL
    from riskflow.plans.splits import _split_sql
    return f"""
WITH s AS ({_split_sql()}),
v AS ({VASOPRESSOR_FEATURES_SQL}),
j AS (SELECT s.stay_id, s.split, v.vaso_max_rate FROM s JOIN v ON v.stay_id = s.stay_id),
cap AS (SELECT quantile_cont(vaso_max_rate, 0.99) AS cap FROM j WHERE split = 'train' AND vaso_max_rate IS NOT NULL)
SELECT j.stay_id, j.split, j.vaso_max_rate,
       CASE WHEN j.vaso_max_rate > cap.cap THEN cap.cap ELSE j.vaso_max_rate END AS vaso_max_rate_capped, cap.cap
FROM j, cap
"""


WINSORIZE_UPPER_SQL = _winsorize_sql()
