"""Profiling reports over the feature matrix (all splits)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskflow.operators import profile as P
from riskflow.plans.extraction import feature_matrix


def _matrix(spark: SparkSession, root: str) -> DataFrame:
    return feature_matrix(spark, root)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return P.profile_columns(_matrix(spark, root))


def missingness_report(spark: SparkSession, root: str) -> DataFrame:
    return P.missingness(_matrix(spark, root))


def nullity_correlation(spark: SparkSession, root: str) -> DataFrame:
    return P.nullity_correlation(_matrix(spark, root))


def feature_histograms(spark: SparkSession, root: str) -> DataFrame:
    return P.histograms(_matrix(spark, root))


def feature_density(spark: SparkSession, root: str) -> DataFrame:
    return P.density(_matrix(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return P.correlation_matrix(_matrix(spark, root))


def label_candidates(spark: SparkSession, root: str) -> DataFrame:
    return P.label_candidates(_matrix(spark, root))


def leakage_audit(spark: SparkSession, root: str) -> DataFrame:
    return P.leakage_audit(_matrix(spark, root))
