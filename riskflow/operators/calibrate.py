"""Recalibration of predicted probabilities, so that they match observed event rates."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_isotonic(rows: DataFrame, score: str = "pred_proba", label: str = "label") -> IsotonicRegressionModel:
    """The non-decreasing function of ``score`` with the least squared error against ``label``.

    Equal scores are averaged first, so the fit sorts distinct scores only, however many rows share one.
    """
    rates = rows.groupBy(score).agg(F.avg(F.col(label).cast("double")).alias("rate"), F.count("*").cast("double").alias("n"))
    return IsotonicRegression(featuresCol=score, labelCol="rate", weightCol="n", predictionCol="calibrated").fit(rates)


def recalibrate(val: DataFrame, test: DataFrame, by: str = "model_name", score: str = "pred_proba",
                label: str = "label") -> DataFrame:
    """``test`` with ``calibrated``, fitted per value of ``by`` on ``val``.

    Between two scores of ``val`` the values are joined by a straight line; outside them the nearest value holds.
    Groups without rows in ``val`` get NULL. ``by`` names models, whose number is that of the registry.
    """
    groups = [r[0] for r in val.where(F.col(by).isNotNull()).select(by).distinct().collect()]
    fitted = [fit_isotonic(val.where(F.col(by) == group), score, label).transform(test.where(F.col(by) == group))
              for group in sorted(groups)]
    rest = test.where(F.col(by).isNull() | ~F.col(by).isin(groups)).withColumn("calibrated", F.lit(None).cast("double"))
    return reduce(DataFrame.unionByName, fitted, rest)
