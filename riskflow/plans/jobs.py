"""Whole runs that leave files behind: extraction for training, and the figures of the performance dashboard.

Each run writes to a new folder under the session's shared folder and returns what it has stored.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions.columns import sigmoid
from riskflow.functions.stages import shared_folder
from riskflow.operators import cohort as C
from riskflow.operators import evaluate as V
from riskflow.operators import features as X
from riskflow.operators import linear as LIN
from riskflow.operators import preprocess as PP
from riskflow.operators.sampling import temporal_split
from riskflow.plans.extraction import feature_columns
from riskflow.plans.scoring import linear_model
from riskflow.plans.splits import matrix_with_split
from riskflow.sources.files import write_versioned
from riskflow.sources.tables import Tables

SPLITS = ("train", "val", "test")


def _run_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def _keep(df: DataFrame, out: str, name: str) -> DataFrame:
    """Write a dated snapshot and a copy under the stable ``name``; returns the copy as read back."""
    spark = df.sparkSession
    snapshot = write_versioned(df, out, name)
    spark.read.schema(df.schema).parquet(snapshot).write.parquet(f"{out}/{name}")
    return spark.read.schema(df.schema).parquet(f"{out}/{name}")


def run_full_extraction(spark: SparkSession, root: str, out: str) -> DataFrame:
    """From raw event tables to imputed feature data by split, every stage stored under ``out``.

    The matrix is put together from the stored feature tables, so each event table is aggregated once. Missing
    values are filled with the median of the training stays and marked; a feature that no training stay has stays NULL.
    """
    t = Tables(spark, root)
    cohort = _keep(C.build_cohort(t.icustays, t.patients, t.admissions), out, "cohort")
    labelled = _keep(C.horizon_labels(cohort, t.inputevents, t.procedureevents), out, "labelled_cohort")
    blocks = {"static_features": X.static_features(cohort), "vital_features": X.vital_features(t.chartevents, cohort),
              "lab_features": X.lab_features(t.labevents, cohort),
              "fluid_features": X.fluid_features(t.inputevents, t.outputevents, cohort),
              "vasopressor_features": X.vasopressor_features(t.inputevents, cohort)}
    matrix = reduce(lambda rows, block: rows.join(_keep(block[1], out, block[0]), "stay_id", "left"), blocks.items(),
                    labelled.select("stay_id", "intime", "label"))
    features = feature_columns()
    matrix = _keep(matrix.select("stay_id", "intime", "label", *features), out, "feature_matrix")
    rows = _keep(temporal_split(matrix), out, "split_matrix")
    medians = PP.median_of(rows.where("split = 'train'"), features)

    def cell(feature: str):
        own, fill = F.col(feature).cast("double"), F.lit(medians[feature]).cast("double")
        return F.struct(F.lit(feature).alias("feature"), F.coalesce(own, fill).alias("value"),
                        (own.isNull() & fill.isNotNull()).alias("imputed"))

    long = rows.select("stay_id", "intime", "split", "label", F.inline(F.array(*map(cell, features))))
    stored = [_keep(long.where(F.col("split") == split), out, split) for split in SPLITS]
    names = spark.createDataFrame(list(enumerate(features)), "position int, feature string").coalesce(1)
    write_versioned(names, out, "features", "csv")
    names.write.option("header", True).csv(f"{out}/features")
    return reduce(DataFrame.unionByName, stored)


def extraction_job(spark: SparkSession, root: str) -> DataFrame:
    """Feature data of all stays under ``root``, one row per stay and feature, stored with every stage before it."""
    return run_full_extraction(spark, root, _run_folder(spark, "extraction"))


def dashboard_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Figures of the portable model on each split, also written as one JSON object keyed by split."""
    model = linear_model(spark, root)
    scored = LIN.with_z(matrix_with_split(spark, root), model, "z").select(
        "split", "label", sigmoid(LIN.logit_of(F.col("z"), model)).alias("score"))
    folder = _run_folder(spark, "dashboard-metrics")
    metrics = V.split_metrics(scored, model.threshold)
    metrics.write.parquet(f"{folder}/metrics")
    metrics = spark.read.parquet(f"{folder}/metrics")
    figures = F.struct(*[c for c in metrics.columns if c != "split"])
    metrics.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("split", figures)))).alias("json")) \
        .coalesce(1).write.text(f"{folder}/json")
    return metrics
