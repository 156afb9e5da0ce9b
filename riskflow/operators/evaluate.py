"""Evaluation of scored sets: threshold metrics, ROC / PR areas, calibration, decision curves.

Curve metrics share one base: counts per group and *distinct* score, then running sums in
descending score order within the group. The sums run per score range (``global_rank``), so a
group with many distinct scores is shared between tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.functions.columns import safe_ratio
from riskflow.functions.ordering import global_rank

GROUP = ["model_name", "model_version", "split"]


def clean_scores(scores: DataFrame, key=("model_name", "model_version", "stay_id"),
                 score: str = "pred_proba", drop_missing: bool = True) -> DataFrame:
    """Collapse repeated rows (copies share the key), turn NaN into NULL and, by default,
    leave out rows without a score."""
    df = scores.dropDuplicates(list(key)).withColumn(score, F.when(~F.isnan(score), F.col(score)))
    if drop_missing:
        df = df.where(F.col(score).isNotNull())
    return df


def score_counts(df: DataFrame, by=GROUP, score: str = "pred_proba", label: str = "label") -> DataFrame:
    """Per group and distinct score: positives, negatives, and descending running sums.

    Adds cum_tp / cum_fp (rows with score >= t) and the group totals P and N.
    """
    counts = df.groupBy(*by, score).agg(
        F.sum(F.col(label)).cast("long").alias("pos"),
        F.sum(1 - F.col(label)).cast("long").alias("neg"),
    )
    ranked = global_rank(counts.withColumn("_descending", -F.col(score)), ["_descending"], "_place", partition_by=list(by),
                         running={"cum_tp": F.col("pos"), "cum_fp": F.col("neg")}).drop("_descending", "_place")
    return _with_group(ranked, by, F.sum("pos").alias("P"), F.sum("neg").alias("N"))


def _with_group(df: DataFrame, by, *totals: Column) -> DataFrame:
    """Add aggregates of each group to its rows."""
    groups = df.groupBy(*[F.col(c).alias(f"_by_{c}") for c in by]).agg(*totals)
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_by_{c}")) for c in by])
    return df.join(groups, same).drop(*[f"_by_{c}" for c in by])


def roc_auc(df: DataFrame, by=GROUP, score: str = "pred_proba", label: str = "label") -> DataFrame:
    """Area under ROC: share of (positive, negative) pairs ranked right, ties counting half."""
    c = score_counts(df, by, score, label)
    term = F.col("pos") * (F.col("N") - F.col("cum_fp") + F.col("neg") / 2.0)
    out = c.groupBy(*by).agg(F.first("P").alias("n_pos"), F.first("N").alias("n_neg"),
                             F.sum(term).alias("_s"))
    return out.select(*by, "n_pos", "n_neg",
                      F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                             F.col("_s") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"))


def average_precision(df: DataFrame, by=GROUP, score: str = "pred_proba", label: str = "label") -> DataFrame:
    """Step-wise area under precision-recall: sum of (R(t) - R(prev)) * P(t) over distinct t."""
    c = score_counts(df, by, score, label)
    term = (F.col("pos") / F.col("P")) * (F.col("cum_tp") / (F.col("cum_tp") + F.col("cum_fp")))
    out = c.groupBy(*by).agg(F.first("P").alias("n_pos"),
                             F.sum(F.when(F.col("P") > 0, term)).alias("_ap"))
    return out.select(*by, "n_pos", F.when(F.col("n_pos") > 0, F.col("_ap")).alias("ap"))


def brier(df: DataFrame, by=GROUP, score: str = "pred_proba", label: str = "label") -> DataFrame:
    out = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                              F.avg(F.pow(F.col(score) - F.col(label), 2)).alias("brier"))
    return out.withColumn("one_minus_brier", 1 - F.col("brier"))


def confusion_columns(tp: Column, fp: Column, tn: Column, fn: Column, digits: int | None = 4) -> list[Column]:
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    f1 = safe_ratio(2 * precision * recall, precision + recall)
    spec = safe_ratio(tn, tn + fp)
    acc = safe_ratio(tp + tn, tp + fp + tn + fn)

    def r(c):
        return F.round(c, digits) if digits is not None else c

    return [r(precision).alias("precision"), r(recall).alias("recall"), r(f1).alias("f1"),
            r(spec).alias("specificity"), r(acc).alias("accuracy")]


def confusion_at(df: DataFrame, threshold: Column | float, by=GROUP, score: str = "pred_proba",
                 label: str = "label") -> DataFrame:
    """TP, FP, TN, FN and ratios with positive when score >= threshold (per-row threshold allowed)."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    pos = F.col(score) >= t
    y = F.col(label) == 1
    agg = df.groupBy(*by).agg(
        F.first(t).alias("threshold"),
        F.count_if(pos & y).alias("tp"), F.count_if(pos & ~y).alias("fp"),
        F.count_if(~pos & ~y).alias("tn"), F.count_if(~pos & y).alias("fn"),
    )
    return agg.select(*by, "threshold", "tp", "fp", "tn", "fn",
                      *confusion_columns(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn")))


def threshold_sweep(df: DataFrame, mark: float = 0.20, by=GROUP, score: str = "pred_proba",
                    label: str = "label") -> DataFrame:
    """Precision, recall, F1 and FPR at every distinct score; marks the score nearest ``mark``."""
    c = score_counts(df, by, score, label)
    tp, fp = F.col("cum_tp"), F.col("cum_fp")
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, F.col("P"))
    distance = F.struct(F.abs(F.col(score) - mark), F.col(score))
    return _with_group(c, by, F.min(distance).alias("_nearest")).select(
        *by, F.col(score).alias("threshold"), tp.alias("tp"), fp.alias("fp"),
        precision.alias("precision"), recall.alias("recall"),
        safe_ratio(2 * precision * recall, precision + recall).alias("f1"),
        safe_ratio(fp, F.col("N")).alias("fpr"),
        (distance == F.col("_nearest")).alias("nearest"),
    )


def threshold_at_recall(df: DataFrame, min_recall: float = 0.8, default: float = 0.5,
                        by=("model_name", "model_version"), score: str = "pred_proba",
                        label: str = "label") -> DataFrame:
    """Largest distinct score whose recall reaches ``min_recall``; ``default`` when none does."""
    by = list(by)
    c = score_counts(df, by, score, label)
    recall = F.when(F.col("P") > 0, F.col("cum_tp") / F.col("P"))
    precision = F.col("cum_tp") / (F.col("cum_tp") + F.col("cum_fp"))
    ok = recall >= min_recall
    best = c.groupBy(*by).agg(
        F.max(F.when(ok, F.col(score))).alias("_t"),
        F.max_by(F.struct(recall.alias("recall"), precision.alias("precision")),
                 F.when(ok, F.col(score))).alias("_m"),
    )
    return best.select(
        *by, F.coalesce(F.col("_t"), F.lit(default)).alias("threshold"),
        F.when(F.col("_t").isNotNull(), F.col("_m.recall")).alias("recall"),
        F.when(F.col("_t").isNotNull(), F.col("_m.precision")).alias("precision"),
    )


def calibration_bins(df: DataFrame, bins: int = 10, by=GROUP, score: str = "pred_proba",
                     label: str = "label") -> DataFrame:
    """Uniform right-closed bins: bin = number of inner edges strictly below the score."""
    edges = [round(k / bins, 10) for k in range(1, bins)]
    b = sum((F.col(score) > F.lit(e)).cast("int") for e in edges)
    agg = df.withColumn("bin", b).groupBy(*by, "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_pred"),
        F.avg(F.col(label).cast("double")).alias("mean_true"))
    return agg.select(*by, "bin", (F.col("bin") / F.lit(float(bins))).alias("bin_start"),
                      ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_end"),
                      "n", "mean_pred", "mean_true")


def _grid_threshold(i: Column, lo: float, hi: float, steps: int) -> Column:
    return F.lit(lo) + i * F.lit(hi - lo) / F.lit(float(steps - 1))


def decision_curve(df: DataFrame, lo: float = 0.01, hi: float = 0.50, steps: int = 200, by=GROUP,
                   score: str = "pred_proba", label: str = "label") -> DataFrame:
    """Net benefit at ``steps`` even thresholds, with treat-all and treat-none references.

    Each score is bucketed to the highest grid index whose threshold it reaches, counts are
    taken per bucket, and a running sum over at most ``steps`` rows per group gives TP / FP.
    """
    width = (hi - lo) / (steps - 1)
    p = F.col(score)
    k0 = F.floor((p - lo) / width).cast("int")
    k = (F.when(p >= _grid_threshold(k0 + 1, lo, hi, steps), k0 + 1)
         .when(p < _grid_threshold(k0, lo, hi, steps), k0 - 1).otherwise(k0))
    k = F.when(p < F.lit(lo), F.lit(-1)).when(k > steps - 1, F.lit(steps - 1)).otherwise(k)
    bucketed = df.withColumn("i", k).groupBy(*by, "i").agg(
        F.sum(F.col(label)).cast("long").alias("pos"), F.sum(1 - F.col(label)).cast("long").alias("neg"))
    totals = bucketed.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    grid = totals.select(*by, "P", "N", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("i"))
    j = grid.join(bucketed, [*by, "i"], "left").fillna(0, ["pos", "neg"])
    w = Window.partitionBy(*by).orderBy(F.col("i").desc()).rowsBetween(Window.unboundedPreceding, 0)
    j = j.withColumns({"tp": F.sum("pos").over(w), "fp": F.sum("neg").over(w)})
    t = _grid_threshold(F.col("i"), lo, hi, steps)
    n = F.col("P") + F.col("N")
    odds = t / (1 - t + F.lit(1e-9))
    prev = F.col("P") / n
    return j.select(
        *by, F.col("i").cast("int").alias("i"), t.alias("threshold"),
        (F.col("tp") / n - F.col("fp") / n * odds).alias("net_benefit"),
        (prev - (1 - prev) * odds).alias("treat_all"),
        F.lit(0.0).alias("treat_none"),
    )


def split_metrics(scored: DataFrame, threshold: float, uncalibrated: str = "train") -> DataFrame:
    """Per ``split``: areas, Brier score, ratios at ``threshold`` and the reliability table, unrounded.

    ``scored`` has ``split``, ``label`` and ``score``. The split ``uncalibrated``, on which the model was fitted, gets no table.
    """
    by = ["split"]
    counts = confusion_at(scored, threshold, by, "score").select("split", "threshold", *confusion_columns(
        *map(F.col, ("tp", "fp", "tn", "fn")), digits=None))
    bins = calibration_bins(scored, by=by, score="score").where(F.col("split") != uncalibrated).groupBy("split").agg(
        F.array_sort(F.collect_list(F.struct("bin_start", "bin_end", "n", "mean_pred", "mean_true"))).alias("calibration_curve"))
    areas = roc_auc(scored, by, "score").select("split", F.col("n_pos").alias("positives"), F.col("auc").alias("auroc"))
    return (brier(scored, by, "score").join(areas, by).join(average_precision(scored, by, "score").select("split", "ap"), by)
            .join(counts, by).join(bins, by, "left")
            .select("split", "n", "positives", "auroc", F.col("ap").alias("auprc"), "brier", "threshold", "precision",
                    "recall", "specificity", "accuracy", "f1", "calibration_curve"))


def by_attribute(df: DataFrame, attributes: dict[str, Column], threshold: float, by: str = "model_name",
                 score: str = "pred_proba", label: str = "label") -> DataFrame:
    """Alerts and outcomes per value of each attribute; case and outer white space of the values do not count.

    Every attribute divides all rows: NULL and empty values form a group of their own.
    """
    def group(value: Column) -> Column:
        return F.nullif(F.upper(F.regexp_replace(value.cast("string"), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")), F.lit(""))

    entries = [F.struct(F.lit(name).alias("attribute"), group(value).alias("group_value")) for name, value in attributes.items()]
    alert, event = F.col(score) >= threshold, F.col(label) == 1
    counts = df.select(by, score, label, F.inline(F.array(*entries))).groupBy(by, "attribute", "group_value").agg(
        F.count("*").alias("stays"), F.count_if(event).alias("positives"), F.count_if(alert).alias("alerts"),
        F.count_if(alert & event).alias("caught"), F.avg(score).alias("mean_score"))

    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.nullif(F.col(whole), F.lit(0))

    return counts.select(by, "attribute", "group_value", "stays", "positives", "alerts", "caught",
                         share("caught", "positives").alias("recall"), share("caught", "alerts").alias("precision"),
                         share("positives", "stays").alias("event_rate"), "mean_score")


def leaderboard(scores: DataFrame, min_recall: float = 0.8, default: float = 0.5) -> DataFrame:
    """Per model version: test metrics at the threshold chosen on validation, ranked by
    average precision within each model name (ties to the higher version)."""
    key = ["model_name", "model_version"]
    test = scores.where(F.col("split") == "test")
    val = scores.where(F.col("split") == "val")
    thr = threshold_at_recall(val, min_recall, default, by=key).select(*key, "threshold")
    auc = roc_auc(test, key).select(*key, "auc")
    ap = average_precision(test, key).select(*key, "ap")
    br = brier(test, key).select(*key, "brier", "one_minus_brier")
    tt = test.join(thr, key, "left").withColumn("threshold", F.coalesce("threshold", F.lit(default)))
    conf = confusion_at(tt, F.col("threshold"), key)
    out = (auc.join(ap, key).join(br, key).join(conf, key))
    out = out.select(
        *key, F.round("auc", 4).alias("auc_roc"), F.round("ap", 4).alias("pr_auc"),
        F.round("brier", 4).alias("brier"), F.round("one_minus_brier", 4).alias("one_minus_brier"),
        F.round("threshold", 4).alias("threshold"), "precision", "recall", "f1", "specificity")
    w = Window.partitionBy("model_name").orderBy(F.col("pr_auc").desc_nulls_last(),
                                                 F.col("model_version").desc())
    return out.withColumn("rank", F.row_number().over(w).cast("int")) \
        .withColumn("is_best", F.col("rank") == 1)
