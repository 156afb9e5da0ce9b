"""Model training, comparison and importance queries."""

from __future__ import annotations

import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from math import gcd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow.functions.lineage import keep, materialize
from riskflow.functions.ordering import global_rank
from riskflow.operators import evaluate as V
from riskflow.operators import models as MD
from riskflow.operators import sampling as S
from riskflow.operators import smote as SM
from riskflow.plans.preprocessing import _fitted
from riskflow.plans.scoring import _contributions


def model_ready(spark: SparkSession, root: str):
    """Fitted preprocessing and the wide model-ready matrix of every stay."""
    model, fm = _fitted(spark, root)
    return model, model.transform_wide(fm)


def _logistic(spark: SparkSession, root: str):
    """The class-balanced L2 logistic regression, fitted once per session."""
    pp, wide = model_ready(spark, root)
    return keep(spark, "logistic", root, lambda: MD.fit_logistic(wide.where(F.col("split") == "train"), pp.kept))


def logistic_training(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the class-balanced L2 logistic regression, intercept at position -1."""
    pp, fit = model_ready(spark, root)[0], _logistic(spark, root)
    rows = [(i, f, float(c)) for i, (f, c) in enumerate(zip(pp.kept, fit.coefficients.toArray()))]
    rows.append((-1, "(intercept)", float(fit.intercept)))
    return spark.createDataFrame(rows, "position int, feature string, coefficient double")


def _ranked_importance(spark: SparkSession, pairs: list[tuple[str, float]], top: int = 20) -> DataFrame:
    df = spark.createDataFrame(pairs, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), "feature")
    return df.orderBy(F.col("importance").desc(), "feature").limit(top) \
        .select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")


def _forest(spark: SparkSession, root: str):
    """The class-balanced random forest (500 trees, depth 10, 2 rows per leaf), fitted once per session."""
    pp, wide = model_ready(spark, root)
    return keep(spark, "forest", root, lambda: MD.fit_forest(wide.where(F.col("split") == "train"), pp.kept))


def forest_training(spark: SparkSession, root: str) -> DataFrame:
    """Class-balanced random forest (500 trees, depth 10, 2 rows per leaf); top-20 importances."""
    return _ranked_importance(spark, MD.importance_table(_forest(spark, root), model_ready(spark, root)[0].kept))


#: MLlib takes about 0.3 seconds for a round of boosting even on few rows; the presets allow 500 to 1000 rounds.
BOOSTING_ROUNDS = 200


def _boosted(spark: SparkSession, root: str, preset: str, rounds: int = BOOSTING_ROUNDS):
    """The boosted trees of a preset and their validation losses, fitted once per session."""
    pp, wide = model_ready(spark, root)
    train, val = (wide.where(F.col("split") == part) for part in ("train", "val"))
    rounds = min(rounds, MD.BOOSTING_PRESETS[preset]["maxIter"])
    return keep(spark, f"boosted-{preset}-{rounds}", root, lambda: MD.fit_boosted(train, val, pp.kept, preset, maxIter=rounds))


def boosted_training(spark: SparkSession, root: str, rounds: int = BOOSTING_ROUNDS) -> DataFrame:
    """Boosted trees with the settings of three libraries, each ended after 50 rounds without a smaller validation loss
    or after ``rounds``. The presets are fitted at the same time.

    One row per preset: validation AUC and average precision, ``trees`` kept, ``rounds`` tried and the smallest ``val_loss``."""
    pp, wide = model_ready(spark, root)
    with ThreadPoolExecutor(len(MD.BOOSTING_PRESETS)) as pool:
        fits = list(pool.map(lambda preset: _boosted(spark, root, preset, rounds), MD.BOOSTING_PRESETS))
    every = reduce(DataFrame.unionByName, [
        MD.positive_score(model, wide.where(F.col("split") == "val"), pp.kept).withColumns(
            {"model_name": F.lit(preset), "model_version": F.lit(1), "split": F.lit("val")})
        for preset, (model, _) in zip(MD.BOOSTING_PRESETS, fits, strict=True)])
    tried = [(preset, model.getNumTrees, len(losses), float(min(losses)))
             for preset, (model, losses) in zip(MD.BOOSTING_PRESETS, fits, strict=True)]
    return spark.createDataFrame(tried, "model_name string, trees int, rounds int, val_loss double") \
        .join(V.roc_auc(every).select("model_name", "auc"), "model_name", "left") \
        .join(V.average_precision(every).select("model_name", "ap"), "model_name", "left") \
        .select("model_name", "auc", "ap", "trees", "rounds", "val_loss")


FAMILIES = ("logistic", "random_forest", *MD.BOOSTING_PRESETS)


def _family_fit(spark: SparkSession, root: str, name: str):
    """The fitted model of a family and how much each input counts in it."""
    pp, wide = model_ready(spark, root)
    train = wide.where(F.col("split") == "train")
    if name == "logistic":
        model = _logistic(spark, root)
        spread = train.agg(*[F.stddev_pop(c).alias(c) for c in pp.kept]).first()
        return model, [(f, abs(float(w)) * (spread[f] or 0.0)) for f, w in zip(pp.kept, model.coefficients.toArray(), strict=True)]
    model = _forest(spark, root) if name == "random_forest" else _boosted(spark, root, name)[0]
    return model, MD.importance_table(model, pp.kept)


def compare_families(spark: SparkSession, root: str, fit: Callable, top: int = 10) -> DataFrame:
    """Metrics and explanation of every family that ``fit`` can fit, per split; the error of the others."""
    pp, wide = model_ready(spark, root)
    parts = wide.select("stay_id", "label", "split", *pp.kept)

    def attempt(name: str) -> tuple[DataFrame | None, list, str | None]:
        try:
            model, importance = fit(spark, root, name)
            scores = MD.positive_score(model, parts, pp.kept, ["stay_id", "split"]).withColumns(
                {"label": F.col("label").cast("int"), "model_name": F.lit(name), "model_version": F.lit(1)})
            return materialize(scores, f"scores-{name}"), sorted(importance, key=lambda f: (-f[1], f[0]))[:top], None
        except Exception as error:  # one family that fails does not stop the others
            return None, [], f"{type(error).__name__}: {error}"

    with ThreadPoolExecutor(len(FAMILIES)) as pool:
        found = dict(zip(FAMILIES, pool.map(attempt, FAMILIES), strict=True))
    scored = [scores for scores, _, _ in found.values() if scores is not None]
    explained = [(name, important) for name, (_, important, error) in found.items() if error is None]
    errors = [(name, error) for name, (_, _, error) in found.items() if error is not None]
    names = spark.createDataFrame([(n, s) for n in FAMILIES for s in ("train", "val", "test")], "model_name string, split string")
    failed = spark.createDataFrame(errors, "model_name string, error string")
    inputs = spark.createDataFrame(explained, "model_name string, explanation array<struct<feature:string,importance:double>>")
    schema = "stay_id long, split string, label int, pred_proba double, model_name string, model_version int"
    every = materialize(reduce(DataFrame.unionByName, scored, spark.createDataFrame([], schema)), "scores")
    by = ["model_name", "split"]
    threshold = V.threshold_at_recall(every.where("split = 'val'")).select("model_name", "threshold")
    positive = (F.col("label") == 1), (F.col("pred_proba") >= F.col("threshold"))
    hits = every.join(threshold, "model_name", "left").groupBy(*by).agg(
        F.count("*").alias("n"), F.first("threshold").alias("threshold"),
        (F.count_if(positive[0] & positive[1]) / F.nullif(F.count_if(positive[0]), F.lit(0))).alias("recall"),
        (F.count_if(positive[0] & positive[1]) / F.nullif(F.count_if(positive[1]), F.lit(0))).alias("precision"),
        F.avg((F.col("pred_proba") - F.col("label")) ** 2).alias("brier"))
    return names.join(hits, by, "left").join(V.roc_auc(every, by=by).select(*by, "auc"), by, "left") \
        .join(V.average_precision(every, by=by).select(*by, "ap"), by, "left") \
        .join(inputs, "model_name", "left").join(failed, "model_name", "left") \
        .select("model_name", "split", "n", "auc", "ap", "brier", "threshold", "recall", "precision", "explanation", "error")


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression, random forest and three boosted families on train, validation and test stays.

    One row per family and split: AUC, average precision, Brier score, and recall and precision at the threshold that reaches 80 % recall on
    validation stays. ``explanation`` has the ten inputs that count most: weight times spread in the logistic model, impurity gain in trees.
    A family that fails has its ``error`` and no figures."""
    return compare_families(spark, root, _family_fit)


def importance_stability(spark: SparkSession, root: str, reps: int = 3, size: int = 200, top: int = 20) -> DataFrame:
    """Mean and population std, over bootstrap resamples of test stays, of each input's mean
    absolute linear contribution; top ``top`` by mean."""
    fm, _, contribs = _contributions(spark, root)
    test = fm.where(F.col("split") == "test")
    draws = S.bootstrap_draws(test.select("stay_id"), reps, size)
    long = test.select("stay_id", F.inline(contribs))
    per = draws.join(long, "stay_id").groupBy("rep", "feature").agg(F.avg(F.abs("contribution")).alias("m"))
    agg = per.groupBy("feature").agg(F.avg("m").alias("mean_abs"), F.stddev_pop("m").alias("std_abs"))
    w = Window.orderBy(F.col("mean_abs").desc(), "feature")
    return agg.orderBy(F.col("mean_abs").desc(), "feature").limit(top) \
        .select(F.row_number().over(w).cast("int").alias("rank"), "feature", "mean_abs", "std_abs")


def permutation_drops(rows: DataFrame, weights: list[float], repeats: int = 10, seed: int = 42) -> DataFrame:
    """Drop in average precision of a linear model when one input is shuffled, per ``rep`` and input ``j``.

    ``rows`` has ``stay_id``, ``label`` and the array ``x``. Rows are numbered once; repeat r gives row p the input of row
    ``(a p + c) mod n``, a permutation as a and n have no common divisor. Only the shuffled input's term of the
    score changes, so every (repeat, input) score is one column expression.
    """
    weight = F.array(*map(F.lit, weights))
    scored = rows.withColumn("s", F.aggregate(F.zip_with("x", weight, lambda x, w: x * w), F.lit(0.0), lambda total, term: total + term))
    ranked = global_rank(scored.select("stay_id", "label", "x", "s"), ["stay_id"], "pos")
    n = ranked.count()
    base = V.average_precision(ranked.withColumn("g", F.lit(0)), by=["g"], score="s").first()
    rng = random.Random(seed)
    steps: list[tuple[int, int]] = []
    while n and len(steps) < repeats:
        step = rng.randrange(1, n + 1)
        if gcd(step, n) == 1:
            steps.append((step, rng.randrange(n)))
    moves = F.array(*[F.struct(F.lit(a).cast("long").alias("a"), F.lit(c).cast("long").alias("c")) for a, c in steps])
    moved = ranked.select("label", "x", "s", "pos", F.posexplode(moves).alias("rep", "move")) \
        .withColumn("source", (F.col("move.a") * F.col("pos") + F.col("move.c")) % n + 1)
    given = moved.join(ranked.select(F.col("pos").alias("source"), F.col("x").alias("other")), "source")
    change = F.zip_with(F.zip_with("other", "x", lambda o, x: o - x), weight, lambda d, w: d * w)
    every = given.select("rep", "label", "s", F.posexplode(change).alias("j", "change")).withColumn("s", F.col("s") + F.col("change"))
    return V.average_precision(every, by=["rep", "j"], score="s").select("rep", "j", (F.lit(base.ap if base else None) - F.col("ap")).alias("drop"))


def permutation_importance(spark: SparkSession, root: str, repeats: int = 10, top: int = 20, seed: int = 42) -> DataFrame:
    """Drop in average precision of the logistic model that ``logistic_training`` fits, on validation stays, when one
    input is shuffled; mean and std over ``repeats`` seeded permutations, top ``top``."""
    pp, wide = model_ready(spark, root)
    val = wide.where(F.col("split") == "val").select("stay_id", "label", F.array(*[F.col(c).cast("double") for c in pp.kept]).alias("x"))
    drops = permutation_drops(val, [float(w) for w in _logistic(spark, root).coefficients.toArray()], repeats, seed)
    names = spark.createDataFrame(list(enumerate(pp.kept)), "j int, feature string")
    agg = drops.join(F.broadcast(names), "j").groupBy("feature") \
        .agg(F.avg("drop").alias("mean_drop"), F.stddev_pop("drop").alias("std_drop"))
    win = Window.orderBy(F.col("mean_drop").desc(), "feature")
    return agg.orderBy(F.col("mean_drop").desc(), "feature").limit(top) \
        .select(F.row_number().over(win).cast("int").alias("rank"), "feature", "mean_drop", "std_drop")


def train_vectors(spark: SparkSession, root: str) -> tuple[list[str], DataFrame]:
    """Model-ready training rows as (stay_id, label, features array in position order)."""
    pp, wide = model_ready(spark, root)
    train = wide.where(F.col("split") == "train")
    return pp.kept, train.select("stay_id", "label", F.array(*[F.col(c) for c in pp.kept]).alias("features"))


def smote_oversample(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    _, rows = train_vectors(spark, root)
    return SM.smote(rows, k, seed)


def cross_validated_ap(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Average precision per stratified fold of the class-balanced logistic regression fitted
    on the other folds after oversampling them; the mean is the row with fold -1."""
    from pyspark.ml.functions import array_to_vector
    names, rows = train_vectors(spark, root)
    folds = materialize(S.stratified_folds(rows, k=k, seed=seed))
    scored = None
    for f in range(k):
        fit_rows = materialize(SM.smote(folds.where(F.col("fold") != f).drop("fold"), seed=seed + f))
        fit_wide = fit_rows.select("label", *[F.col("features")[i].alias(c) for i, c in enumerate(names)],
                                   F.monotonically_increasing_id().alias("stay_id"))
        model = MD.fit_logistic(fit_wide, names)
        held = folds.where(F.col("fold") == f).withColumn("features", array_to_vector("features"))
        s = model.transform(held).select(F.lit(f).alias("fold"), "label",
                                         MD.vector_to_array("probability")[1].alias("pred_proba"))
        scored = s if scored is None else scored.unionByName(s)
    ap = V.average_precision(scored, by=["fold"]).select("fold", "n_pos", "ap")
    mean = ap.agg(F.lit(-1).alias("fold"), F.sum("n_pos").alias("n_pos"), F.avg("ap").alias("ap"))
    return ap.unionByName(mean)


def _run_root(spark: SparkSession, name: str) -> str:
    from riskflow.streaming.jobs import run_folder
    return run_folder(spark, name)


def preprocessing_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit the transform on training stays; write the fitted state, the model-ready matrix by
    split with its feature list, and an oversampled training set. Returns what was written,
    read back from storage."""
    from riskflow.plans.preprocessing import run_preprocessing
    out = _run_root(spark, "preprocessing")
    model = run_preprocessing(spark, root, out)
    matrix = spark.read.parquet(f"{out}/matrix")
    train = matrix.where(F.col("split") == "train").groupBy("stay_id", "label").agg(
        F.sort_array(F.collect_list(F.struct("position", "value"))).alias("__v"))
    # One row per stay: the list is bounded by the number of kept inputs.
    train = train.select("stay_id", "label", F.transform("__v", lambda e: e["value"]).alias("features"))
    SM.smote(train).write.mode("errorifexists").parquet(f"{out}/train_balanced")
    balanced = spark.read.parquet(f"{out}/train_balanced")
    parts = [
        matrix.groupBy(F.concat(F.lit("matrix/"), F.col("split")).alias("artifact"))
        .agg(F.count_distinct("stay_id").alias("rows")),
        balanced.groupBy(F.concat(F.lit("train_balanced/label="), F.col("label").cast("string")).alias("artifact"))
        .agg(F.count(F.lit(1)).alias("rows")),
        spark.read.option("header", True).csv(f"{out}/features").agg(
            F.lit("features").alias("artifact"), F.count(F.lit(1)).alias("rows")),
        spark.createDataFrame([("state", len(model.kept))], "artifact string, rows bigint"),
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def training_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit the model families, evaluate them, and write the comparison table; returns it as
    read back from storage."""
    out = _run_root(spark, "training")
    model_comparison(spark, root).write.mode("errorifexists").parquet(f"{out}/comparison")
    return spark.read.parquet(f"{out}/comparison")


def tree_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Exact path-dependent Shapley contributions to the positive-class probability of the forest
    that ``forest_training`` fits, per stay and model input (with the forest's expected value).

    Contributions plus ``base`` add up to the forest probability of each stay."""
    from riskflow.operators import treeshap as TS
    pp, wide = model_ready(spark, root)
    trees, weights = TS.forest_trees(spark, _forest(spark, root), f"{_run_root(spark, 'explained-forest')}/model")
    return TS.explain(wide, trees, weights, pp.kept)


def run_logistic_training(spark: SparkSession, root: str, out: str) -> float:
    """Fit the logistic model, choose its threshold on validation stays (80 % recall), and
    save the model with the threshold under ``out``."""
    pp, wide = model_ready(spark, root)
    fit = MD.fit_logistic(wide.where(F.col("split") == "train"), pp.kept)
    val = MD.positive_score(fit, wide.where(F.col("split") == "val"), pp.kept) \
        .withColumns({"model_name": F.lit("logistic"), "model_version": F.lit(1)})
    threshold = V.threshold_at_recall(val).first()["threshold"]
    fit.write().save(f"{out}/model")
    spark.createDataFrame([(threshold, pp.kept)], "threshold double, features array<string>") \
        .coalesce(1).write.mode("errorifexists").json(f"{out}/threshold")
    return threshold


# Search spaces of the two boosted families, mapped onto GBTClassifier parameters
# (leaf-count and L1/L2 ranges have no MLlib counterpart and are not searched).
SEARCH_SPACES = {
    "lightgbm": {"maxIter": ("int", 300, 1200), "stepSize": ("log", 0.01, 0.15), "maxDepth": ("int", 3, 10),
                 "minInstancesPerNode": ("int", 10, 80), "subsamplingRate": ("uniform", 0.6, 1.0),
                 "featureSubset": ("uniform", 0.6, 1.0)},
    "xgboost": {"maxIter": ("int", 200, 1000), "stepSize": ("log", 0.01, 0.15), "maxDepth": ("int", 3, 8),
                "minInstancesPerNode": ("int", 1, 20), "subsamplingRate": ("uniform", 0.6, 1.0),
                "featureSubset": ("uniform", 0.5, 1.0)},
}


def oversampled_folds(spark: SparkSession, root: str, k: int = 5, seed: int = 42):
    """Per fold: the oversampled training part and the real held-out part (both stored)."""
    from pyspark.ml.functions import array_to_vector

    names, rows = train_vectors(spark, root)
    folds = materialize(S.stratified_folds(rows, k=k, seed=seed))
    out = []
    for f in range(k):
        fit_rows = SM.smote(folds.where(F.col("fold") != f).drop("fold"), seed=seed + f)
        train = fit_rows.select("label", array_to_vector("features").alias("features"), F.lit(False).alias("is_val"))
        held = folds.where(F.col("fold") == f).select("label", array_to_vector("features").alias("features"),
                                                      F.lit(True).alias("is_val"))
        both = materialize(train.unionByName(held))
        out.append(both)
    return names, out


def hyperparameter_search(spark: SparkSession, root: str, trials: int = 25, k: int = 5, seed: int = 42,
                          parallel: int = 4) -> DataFrame:
    """Seeded random search per boosted family: each setting's score is the mean average
    precision over stratified folds, each fold fitted on its oversampled training part and
    early-stopped and scored on its real held-out part. Trials run concurrently."""
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import vector_to_array

    from riskflow.operators.tuning import sample_settings
    _, folds = oversampled_folds(spark, root, k, seed)

    def evaluate(setting: dict) -> float:
        params = dict(setting)
        subset = params.pop("featureSubset")
        aps = []
        for f, data in enumerate(folds):
            weighted = MD.with_balanced_weight(data.where(~F.col("is_val"))).unionByName(
                data.where(F.col("is_val")).withColumn("w", F.lit(1.0)))
            gbt = GBTClassifier(featuresCol="features", labelCol="label", weightCol="w",
                                validationIndicatorCol="is_val", validationTol=MD.EARLY_STOP_TOL,
                                featureSubsetStrategy=f"{subset:.3f}", seed=seed, **params)
            model = gbt.fit(weighted)
            held = data.where(F.col("is_val"))
            s = model.transform(held).select(F.lit(f).alias("fold"), "label",
                                             vector_to_array("probability")[1].alias("pred_proba"))
            ap = V.average_precision(s, by=["fold"]).first()["ap"]
            if ap is not None:
                aps.append(ap)
        return sum(aps) / len(aps) if aps else float("nan")

    results = []
    for fam, space in SEARCH_SPACES.items():
        settings = sample_settings(space, trials, seed)
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            scores = list(pool.map(evaluate, settings))
        rows = [(fam, i, {kk: str(v) for kk, v in s.items()}, None if sc != sc else float(sc))
                for i, (s, sc) in enumerate(zip(settings, scores))]
        valid = [r for r in rows if r[3] is not None]
        best = max(valid, key=lambda r: (r[3], -r[1]))[1] if valid else None
        results.extend((fam, i, p, sc, i == best) for fam, i, p, sc in rows)
    return spark.createDataFrame(results, "family string, trial int, params map<string,string>, cv_ap double, "
                                          "is_best boolean")
