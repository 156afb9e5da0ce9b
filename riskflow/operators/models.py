"""Class-balanced model fitting with MLlib on the model-ready matrix.

The model-ready matrix is wide (one column per kept input); MLlib estimators receive it
through a VectorAssembler. Class weights come from the rows being fitted.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions.stages import shared_folder

# Boosting presets approximating three libraries' settings with MLlib's GBTClassifier
# (MLlib has no leaf limit or L1/L2 penalty; column sampling maps to featureSubsetStrategy).
BOOSTING_PRESETS = {
    "lightgbm": {"maxIter": 1000, "stepSize": 0.05, "maxDepth": 6, "subsamplingRate": 0.8,
                 "featureSubsetStrategy": "0.8"},
    "xgboost": {"maxIter": 500, "stepSize": 0.05, "maxDepth": 6, "subsamplingRate": 1.0,
                "featureSubsetStrategy": "all"},
    "catboost": {"maxIter": 1000, "stepSize": 0.03, "maxDepth": 6, "subsamplingRate": 1.0,
                 "featureSubsetStrategy": "all"},
}
#: Boosting ends after so many rounds without a smaller validation loss.
PATIENCE = 50
EARLY_STOP_TOL = 1e-4


def with_balanced_weight(df: DataFrame, label: str = "label", weight: str = "w",
                         fitted: DataFrame | None = None) -> DataFrame:
    """weight = n / (2 * count of rows with the row's label), counted over ``fitted``, the rows that
    a model learns from (by default ``df``)."""
    fitted = df if fitted is None else fitted
    counts = fitted.groupBy(label).agg(F.count(F.lit(1)).alias("__c"))
    n = fitted.count()
    # One row per label value.
    return df.join(F.broadcast(counts), label).withColumn(weight, F.lit(float(n)) / (2.0 * F.col("__c"))).drop("__c")


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="keep").transform(df)


def fitting_rows(df: DataFrame, features: list[str], fitted: DataFrame | None = None) -> DataFrame:
    """``features``, ``label`` and balanced weight ``w`` of every row, checkpointed in at most one partition per core.

    An iterative fit starts thousands of short jobs. Each of their tasks has a fixed cost that soon exceeds its work: it unpacks the plan that
    its rows come from, and in tree fits it hands on statistics of every node and input. A checkpoint has no such plan, and more partitions than cores only add tasks.
    """
    shared_folder(df.sparkSession)
    rows = assemble(with_balanced_weight(df, fitted=fitted), features).select("features", "label", "w")
    return rows.coalesce(df.sparkSession.sparkContext.defaultParallelism).checkpoint()


def fit_logistic(train: DataFrame, features: list[str], C: float = 1.0, max_iter: int = 1000):
    """L2 logistic regression minimising 0.5 ||w||^2 + C * sum_i c_i * logloss_i with balanced
    c_i; MLlib scales the loss by 1 / sum(c_i) = 1 / n, so regParam = 1 / (C * n)."""
    data = fitting_rows(train, features)
    n = data.count()
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="w", regParam=1.0 / (C * n),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=max_iter, tol=1e-12)
    return lr.fit(data)


def fit_forest(train: DataFrame, features: list[str], trees: int = 500, depth: int = 10, min_leaf: int = 2,
               seed: int = 42):
    """Class-balanced random forest. Every row keeps the node it has reached in each tree: finding it again from the
    root for every level takes most of the time of a large forest."""
    data = fitting_rows(train, features)
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="w", numTrees=trees,
                                maxDepth=depth, minInstancesPerNode=min_leaf, seed=seed, cacheNodeIds=True)
    return rf.fit(data)


def best_round(losses: list[float], patience: int = PATIENCE) -> tuple[int, bool]:
    """Rounds to keep, and whether ``patience`` rounds in a row did not improve on them."""
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        elif i - best >= patience:
            return best + 1, True
    return best + 1, False


def first_rounds(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The boosted model as it was after its first ``rounds`` rounds."""
    fitted, jvm = model._java_obj, SparkContext._active_spark_context._jvm
    trees = JavaWrapper._new_java_array(list(fitted.trees())[:rounds], jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel)
    weights = JavaWrapper._new_java_array(model.treeWeights[:rounds], jvm.double)
    shorter = jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        fitted.uid(), trees, weights, fitted.numFeatures(), fitted.numClasses())
    kept = model._copyValues(GBTClassificationModel(shorter), {model.maxIter: rounds})
    kept._transfer_params_to_java()
    return kept


def fit_boosted(train: DataFrame, val: DataFrame, features: list[str], preset: str = "lightgbm", seed: int = 42,
                patience: int = PATIENCE, **params) -> tuple[GBTClassificationModel, list[float]]:
    """Boosted trees up to the round with the smallest loss on the validation rows, and the loss after each round that was tried.

    Fitting goes on until ``patience`` rounds have not improved the loss, or to the end of the preset. As the first rounds of a longer fit equal
    a shorter one, twice as many are fitted where the end is not in sight, and the best ones are kept at last. ``params`` replace those of the preset.
    """
    params = BOOSTING_PRESETS[preset] | params
    data, held_out = fitting_rows(train, features).persist(), fitting_rows(val, features, fitted=train).persist()

    def fit(rounds: int) -> GBTClassificationModel:
        return GBTClassifier(featuresCol="features", labelCol="label", weightCol="w", seed=seed, **params | {"maxIter": rounds}).fit(data)

    rounds, settled = 2 * patience, False
    while not settled and rounds < params["maxIter"]:
        rounds = min(2 * rounds, params["maxIter"])
        model = fit(rounds)
        losses = model.evaluateEachIteration(held_out)
        kept, settled = best_round(losses, patience)
    if kept < rounds:
        model = first_rounds(model, kept)
    data.unpersist()
    held_out.unpersist()
    return model, losses


def positive_score(model, df: DataFrame, features: list[str], key: str | list[str] = "stay_id") -> DataFrame:
    """(key columns, label, pred_proba) with the positive-class probability."""
    out = model.transform(assemble(df, features))
    return out.select(*([key] if isinstance(key, str) else key), "label", vector_to_array("probability")[1].alias("pred_proba"))


def importance_table(model, features: list[str]) -> list[tuple[str, float]]:
    imp = model.featureImportances.toArray()
    return [(f, float(v)) for f, v in zip(features, imp)]


def score_with_pipeline(records: DataFrame, transform, model, features: list[str], version: str | None = None,
                        model_type: str | None = None, key: str = "stay_id", high: float = 0.20,
                        medium: float = 0.10) -> DataFrame:
    """Raw records -> fitted preprocessing -> MLlib model -> score (4 dp), tier and alert.

    ``transform`` is a fitted preprocessing state with ``transform_wide``; a record whose
    inputs give no usable score keeps its key with an error and NULL results."""
    from riskflow.functions.columns import risk_level
    wide = transform.transform_wide(records, features, keep=(key,))
    scored = positive_score(model, wide.withColumn("label", F.lit(0)), features, key)
    p = F.col("pred_proba")
    bad = p.isNull() | F.isnan(p)
    lvl = risk_level(F.when(~bad, p), high, medium)
    return scored.select(key, F.when(~bad, F.round(p, 4)).alias("risk_score"), lvl.alias("risk_level"),
                         F.when(~bad, lvl == "HIGH").alias("alert"),
                         F.lit(version).cast("string").alias("model_version"),
                         F.lit(model_type).cast("string").alias("model_type"),
                         F.when(bad, F.lit("model gave no probability")).alias("error"))
