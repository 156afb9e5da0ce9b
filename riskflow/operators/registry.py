"""Model registry rules: serving version, champion-challenger promotion, alias moves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHAMPION = "champion"


def registry_metric(tag: str = "tag_pr_auc", measured: str = "run_pr_auc"):
    """The tag read as a number after trimming (non-numeric or NaN counts as absent),
    else the measured run metric."""
    t = F.expr(f"try_cast(trim({tag}) AS DOUBLE)")
    t = F.when(~F.isnan(t), t)
    m = F.when(~F.isnan(F.col(measured)), F.col(measured))
    return F.coalesce(t, m)


def serving_versions(versions: DataFrame) -> DataFrame:
    """Per name, the version aliased champion, else the highest version."""
    v = versions.dropDuplicates(["name", "version"])
    return v.groupBy("name").agg(
        F.coalesce(F.max(F.when(F.array_contains("aliases", CHAMPION), F.col("version"))),
                   F.max("version")).alias("version"))


def promotion_decisions(versions: DataFrame, margin: float = 0.0) -> DataFrame:
    """Per name: champion (alias, else newest Production), candidate (newest) and decision."""
    v = versions.dropDuplicates(["name", "version"]).withColumn("metric", registry_metric())
    per = v.groupBy("name").agg(
        F.max("version").alias("candidate_version"),
        F.max(F.when(F.array_contains("aliases", CHAMPION), F.col("version"))).alias("_alias"),
        F.max(F.when(F.col("current_stage") == "Production", F.col("version"))).alias("_prod"),
    ).withColumn("champion_version", F.coalesce("_alias", "_prod"))
    metric = v.select("name", "version", "metric")
    cand = metric.select("name", F.col("version").alias("candidate_version"),
                         F.col("metric").alias("candidate_metric"))
    champ = metric.select("name", F.col("version").alias("champion_version"),
                          F.col("metric").alias("champion_metric"))
    d = per.join(cand, ["name", "candidate_version"], "left") \
        .join(champ, ["name", "champion_version"], "left")
    same = F.coalesce(F.col("candidate_version") == F.col("champion_version"), F.lit(False))
    promote = (~same & F.col("candidate_metric").isNotNull()
               & (F.col("champion_version").isNull()
                  | (F.col("candidate_metric") > F.coalesce("champion_metric", F.lit(0.0)) + margin)))
    decision = F.when(promote, F.lit("promote")).otherwise(F.lit("keep"))
    return d.select(
        "name", F.col("champion_version").cast("int"), F.col("candidate_version").cast("int"),
        "candidate_metric", "champion_metric", decision.alias("decision"),
        F.when(promote, F.col("candidate_version")).otherwise(F.col("champion_version"))
        .cast("int").alias("new_champion_version"),
    )


def apply_promotion(versions: DataFrame, decisions: DataFrame) -> DataFrame:
    """The registry with the champion alias moved: removed from every version of a name,
    then set on its new champion (the old alias is removed before the new one is set)."""
    d = decisions.select("name", "new_champion_version")
    j = versions.join(d, "name", "left")
    stripped = F.array_remove("aliases", CHAMPION)
    is_new = F.coalesce(F.col("version") == F.col("new_champion_version"), F.lit(False))
    aliases = F.when(is_new, F.array_union(stripped, F.array(F.lit(CHAMPION)))).otherwise(stripped)
    return j.withColumn("aliases", aliases).drop("new_champion_version").select(*versions.columns)
