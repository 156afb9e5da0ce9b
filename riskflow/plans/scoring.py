"""Scoring and explanation with the portable linear model, and the batch scoring job."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow import presets
from riskflow.functions.columns import risk_level
from riskflow.functions.ordering import global_rank
from riskflow.operators import linear as LIN
from riskflow.operators import registry as G
from riskflow.plans.extraction import feature_matrix, icu_cohort
from riskflow.plans.monitoring import RECENT_ROWS
from riskflow.plans.splits import matrix_with_split
from riskflow.sources import prediction_log as L
from riskflow.sources.tables import Tables

SERVING_MODEL = "deterioration_24h"


def linear_model(spark: SparkSession, root: str) -> LIN.LinearModel:
    return LIN.LinearModel.from_table(Tables(spark, root).model_coefficients)


def align_inputs(spark: SparkSession, root: str) -> DataFrame:
    return LIN.align_inputs(feature_matrix(spark, root), linear_model(spark, root))


def linear_bundle_score(spark: SparkSession, root: str) -> DataFrame:
    return LIN.score(feature_matrix(spark, root), linear_model(spark, root))


def _contributions(spark: SparkSession, root: str, offset: bool = True):
    model = linear_model(spark, root)
    fm = matrix_with_split(spark, root)
    offsets = LIN.train_average_z(fm.where(F.col("split") == "train"), model) if offset else None
    fm = LIN.with_z(fm, model, "__z")
    return fm, model, LIN.contributions_of(F.col("__z"), model, offsets)


def linear_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Per stay and input: w_j (z_j - mean of z_j over training stays)."""
    fm, _, contribs = _contributions(spark, root)
    return fm.select("stay_id", F.inline(contribs)).select("stay_id", "position", "feature", "contribution")


def top_contributions(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    fm, _, contribs = _contributions(spark, root)
    top = LIN.top_k(contribs, k)
    return fm.select("stay_id", F.posexplode(top).alias("rank", "e")).select(
        "stay_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("e.feature").alias("feature"),
        F.round("e.contribution", 4).alias("shap_value"),
        F.when(F.col("e.contribution") > 0, F.lit(LIN.UP)).otherwise(F.lit(LIN.DOWN)).alias("direction"))


def proxy_contributions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Cheap fallback: the k largest |w_j z_j| per stay, with no training-average offset."""
    model = linear_model(spark, root)
    fm = LIN.with_z(feature_matrix(spark, root), model, "__z")
    contribs = LIN.contributions_of(F.col("__z"), model)
    return fm.select("stay_id", F.posexplode(LIN.top_k(contribs, k)).alias("rank", "e")).select(
        "stay_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("e.feature").alias("feature"),
        F.col("e.contribution").alias("contribution"))


def global_importance(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """Mean |contribution| per input over test stays; the top ``top`` (a bounded top-k)."""
    fm, _, contribs = _contributions(spark, root)
    long = fm.where(F.col("split") == "test").select(F.inline(contribs))
    agg = long.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs"))
    top_rows = agg.orderBy(F.col("mean_abs").desc(), "feature").limit(top)
    w = Window.orderBy(F.col("mean_abs").desc(), "feature")
    return top_rows.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "mean_abs")


def model_importance(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    c = Tables(spark, root).model_coefficients.select("feature", "weight")
    top_rows = c.withColumn("importance", F.abs("weight")).orderBy(F.col("importance").desc(), "feature").limit(top)
    w = Window.orderBy(F.col("importance").desc(), "feature")
    sign = (F.when(F.col("weight") > 0, F.lit("positive")).when(F.col("weight") < 0, F.lit("negative"))
            .otherwise(F.lit("zero")))
    return top_rows.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance",
                           sign.alias("sign"))


def serving_model(spark: SparkSession, root: str, name: str = SERVING_MODEL) -> tuple[str | None, str | None]:
    """(version as text, model type) of the serving version: a single registry row."""
    t = Tables(spark, root)
    serving = G.serving_versions(t.model_versions.where(F.col("name") == name))
    row = (t.model_versions.dropDuplicates(["name", "version"])
           .join(serving, ["name", "version"], "left_semi").select("version", "model_type").collect())
    if not row:
        return None, None
    return str(row[0]["version"]), row[0]["model_type"]


def score_records(df: DataFrame, model: LIN.LinearModel, offsets: list[float], version: str | None,
                  model_type: str | None, key: str = "stay_id", extra: list[str] | None = None) -> DataFrame:
    """Score, tier and explain each record. A record whose inputs give no finite score gets
    its error text and NULL results; the others go on."""
    df = LIN.with_z(df, model, "__z")
    lg = LIN.logit_of(F.col("__z"), model)
    contribs = LIN.contributions_of(F.col("__z"), model, offsets)
    bad = lg.isNull() | F.isnan(lg) | (F.abs(lg) == F.lit(float("inf")))
    p = F.when(~bad, F.lit(1.0) / (F.lit(1.0) + F.exp(-lg)))
    level = risk_level(p, presets.HIGH_CUT, presets.MEDIUM_CUT)
    return df.select(
        key, *(extra or []),
        F.round(p, 4).alias("risk_score"), level.alias("risk_level"),
        F.when(~bad, level == "HIGH").alias("alert"),
        F.when(~bad, LIN.reasons(contribs, 3)).alias("top_features"),
        F.lit(version).cast("string").alias("model_version"),
        F.lit(model_type).cast("string").alias("model_type"),
        F.lit(model.threshold).alias("threshold"),
        F.when(bad, F.lit("score is not a finite number: non-numeric or infinite input")).alias("error"),
        p.alias("__score"), "__z",
    )


SCORED_COLUMNS = ["stay_id", "risk_score", "risk_level", "alert", "top_features", "model_version",
                  "model_type", "threshold", "error"]


def scored_stays(spark: SparkSession, root: str) -> DataFrame:
    """Every stay scored, with the unrounded score and z-vector kept for logging."""
    model = linear_model(spark, root)
    fm = matrix_with_split(spark, root)
    offsets = LIN.train_average_z(fm.where(F.col("split") == "train"), model)
    version, mtype = serving_model(spark, root)
    return score_records(fm, model, offsets, version, mtype, extra=["label", "intime"])


def batch_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    return scored_stays(spark, root).select(*SCORED_COLUMNS)


def log_lines(scored: DataFrame, ts: float) -> DataFrame:
    """Prediction-log JSON for scored rows without error (score at 5 dp, z-vector)."""
    ok = scored.where(F.col("error").isNull())
    return ok.select("stay_id", F.to_json(F.struct(
        F.lit(ts).alias("ts"), F.col("risk_level").alias("risk_level"),
        F.round("__score", 5).alias("risk_score"), F.col("__z").alias("feature_vector"),
        F.col("model_version").alias("model_version"))).alias("line"))


def run_batch_scoring(spark: SparkSession, root: str, out_path: str, log_dir: str) -> DataFrame:
    """Score every stay, write the results, append one log line per scored stay to the log
    dataset under ``log_dir`` and return the per-tier and per-version counters."""
    scored = scored_stays(spark, root)
    scored.select(*SCORED_COLUMNS).write.mode("errorifexists").parquet(out_path)
    written = spark.read.parquet(out_path)
    append_log_lines(spark, root, log_dir)
    return written.where(F.col("error").isNull()).groupBy("model_version", "risk_level").count()


def appended_log(spark: SparkSession, root: str, ts: float | None = None) -> DataFrame:
    """The log with one new line per scored stay: new seq values continue after the last."""
    t = Tables(spark, root)
    log = t.prediction_log.select("seq", "line")
    last = log.agg(F.max("seq")).collect()[0][0] or 0
    lines = log_lines(scored_stays(spark, root), time.time() if ts is None else ts)
    new = global_rank(lines, ["stay_id"], "__i").select(
        (F.col("__i") + F.lit(last)).alias("seq"), "line")
    return log.unionByName(new)


def _versions(spark: SparkSession, log_dir: str, finished: bool = True) -> list[int]:
    """Version numbers under ``log_dir``; with ``finished`` only those with a success marker."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(log_dir)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    out = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        marker = spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
        if name.startswith("version=") and (not finished or fs.exists(marker)):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def current_log(spark: SparkSession, log_dir: str) -> DataFrame | None:
    """The newest complete version of a log dataset (None when there is none yet)."""
    v = _versions(spark, log_dir)
    return spark.read.parquet(f"{log_dir}/version={v[-1]}") if v else None


def append_log_lines(spark: SparkSession, root: str, log_dir: str, ts: float | None = None) -> int:
    """Append one line per scored stay to the log dataset under ``log_dir`` and keep only its
    latest RECENT_ROWS lines. Each append writes a complete new version; readers take the
    newest version with a success marker, so an interrupted append is never seen. Its number is
    not used again, so the next append succeeds."""
    base = current_log(spark, log_dir)
    log = base if base is not None else Tables(spark, root).prediction_log.select("seq", "line")
    last = log.agg(F.max("seq")).collect()[0][0] or 0
    lines = log_lines(scored_stays(spark, root), time.time() if ts is None else ts)
    new = global_rank(lines, ["stay_id"], "__i").select((F.col("__i") + F.lit(last)).alias("seq"), "line")
    keep = log.unionByName(new).orderBy(F.col("seq").desc()).limit(RECENT_ROWS)
    versions = _versions(spark, log_dir, finished=False)
    nxt = (versions[-1] + 1) if versions else 0
    keep.write.mode("errorifexists").parquet(f"{log_dir}/version={nxt}")
    return nxt


def prediction_log_append(spark: SparkSession, root: str) -> DataFrame:
    """The latest RECENT_ROWS lines of the log after appending this batch, parsed."""
    full = appended_log(spark, root)
    keep = full.orderBy(F.col("seq").desc()).limit(RECENT_ROWS)
    n = Tables(spark, root).model_coefficients.count()
    return L.accepted(L.parse_log(keep, n)).select("seq", "ts", "risk_level", "risk_score", "feature_vector")


def prediction_search(spark: SparkSession, root: str, id_text: str = "42", level: str = "HIGH") -> DataFrame:
    """Scored stays whose id contains ``id_text`` (any case) and whose tier is ``level``
    ('ALL' keeps every tier), newest admission first."""
    s = scored_stays(spark, root).select("stay_id", "intime", "risk_level", "risk_score")
    s = s.where(F.lower(F.col("stay_id").cast("string")).contains(id_text.lower()))
    if level != "ALL":
        s = s.where(F.col("risk_level") == level)
    s = s.withColumns({
        "__t": -F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', intime)"),
        "__k": -F.col("stay_id")})
    ranked = global_rank(s, ["__t", "__k"], "pos")
    return ranked.select("pos", "stay_id", "intime", "risk_level", "risk_score",
                         F.format_string("%.1f%%", F.col("risk_score") * 100).alias("score_pct"))


def care_unit_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    s = scored_stays(spark, root).select("stay_id", "risk_score", "risk_level", "label")
    units = icu_cohort(spark, root).select("stay_id", "first_careunit")
    j = s.join(units, "stay_id", "left")
    high = F.col("risk_level") == "HIGH"
    agg = j.groupBy("first_careunit").agg(
        F.count(F.lit(1)).alias("stays"), F.avg("risk_score").alias("mean_score"),
        F.count_if(high).alias("high"), F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(high & (F.col("label") == 1)).alias("caught"))
    return agg.select("first_careunit", "stays", "mean_score", "high",
                      (F.col("high") / F.col("stays")).alias("high_share"), "positives", "caught",
                      F.when(F.col("positives") > 0, F.col("caught") / F.col("positives")).alias("catch_rate"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

MODEL_IMPORTANCE_SQL = """
SELECT row_number() OVER (ORDER BY abs(weight) DESC, feature)::INT AS rank, feature, abs(weight) AS importance,
       CASE WHEN weight > 0 THEN 'positive' WHEN weight < 0 THEN 'negative' ELSE 'zero' END AS sign
FROM model_coefficients
QUALIFY rank <= 20
"""
