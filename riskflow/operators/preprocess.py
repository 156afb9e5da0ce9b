"""Model-input preprocessing fitted on training rows and applied to every row.

Fitting runs a few aggregations over the training rows and keeps only per-column statistics
(medians, modes, cap, means, scales, kept columns), so the fitted state is sized by the
number of features. Applying it is one projection; nothing is collected per row.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow import presets
from riskflow.functions.moments import pairwise_sums, pearson
from riskflow.functions.quantiles import exact_quantiles

INDICATOR_SUFFIX = "_was_missing"
DROP_PREFIXES = ("temp_c_", "gcs_")
CALENDAR = ["admit_hour", "admit_weekday", "admit_month"]
GCS_TOTAL = "gcs_total_mean"
GCS_PARTS = ["gcs_eye_mean", "gcs_motor_mean", "gcs_verb_mean"]
CAP_COLUMN = "vaso_max_rate"
CAP_QUANTILE = 0.99
ID_COLUMNS = ("stay_id", "intime", "label", "split", "position")


def with_model_inputs(df: DataFrame) -> DataFrame:
    """Add the calendar parts of intime and the total coma score."""
    cal = [F.hour("intime").alias("admit_hour"), F.weekday("intime").alias("admit_weekday"),
           F.month("intime").alias("admit_month")]
    total = F.col(GCS_PARTS[0]) + F.col(GCS_PARTS[1]) + F.col(GCS_PARTS[2])
    return df.select("*", *cal, total.alias(GCS_TOTAL))


def input_columns(df: DataFrame) -> list[str]:
    """Model inputs: matrix features minus temp_c_* and gcs_* columns, plus calendar parts and
    the total coma score."""
    base = [c for c in df.columns if c not in ID_COLUMNS and c not in CALENDAR and c != GCS_TOTAL
            and not c.startswith(DROP_PREFIXES)]
    return base + CALENDAR + [GCS_TOTAL]


def infer_roles(train: DataFrame, cols: list[str], skewed=presets.SKEWED_FEATURES) -> dict[str, str]:
    """indicator (by suffix), skewed (listed), binary (non-NULL train values are exactly {0, 1}
    with both present), else continuous. One aggregation over the training rows."""
    candidates = [c for c in cols if not c.endswith(INDICATOR_SUFFIX) and c not in skewed]
    stats = {}
    for r in column_stats(train, candidates, lambda v: [
            F.coalesce(F.bool_and(v.isNull() | v.isin(0.0, 1.0)), F.lit(True)).alias("a"),
            F.count_if(v == 0).alias("z"), F.count_if(v == 1).alias("o")]):
        i = candidates.index(r["feature"])
        stats.update({f"a{i}": r["a"], f"z{i}": r["z"], f"o{i}": r["o"]})
    roles = {}
    for c in cols:
        if c.endswith(INDICATOR_SUFFIX):
            roles[c] = "indicator"
        elif c in skewed:
            roles[c] = "skewed"
        else:
            i = candidates.index(c)
            binary = bool(stats[f"a{i}"]) and stats[f"z{i}"] > 0 and stats[f"o{i}"] > 0
            roles[c] = "binary" if binary else "continuous"
    return roles


def column_stats(df: DataFrame, cols: list[str], aggs) -> list:
    """Per-column aggregates in long form (one narrow aggregation for any number of columns).
    ``aggs`` maps the value column to a list of aggregate expressions."""
    if not cols:
        return []
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in cols]
    long = df.select(F.inline(F.array(*entries)))
    return long.groupBy("feature").agg(*aggs(F.col("v"))).collect()


def median_of(train: DataFrame, cols: list[str], key: str = "stay_id") -> dict[str, float | None]:
    """Exact training medians (mean of the two middle values for an even count)."""
    if not cols:
        return {}
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols]
    long = train.select(F.inline(F.array(*entries)))
    q = {r["feature"]: r["quantile"] for r in exact_quantiles(long, "feature", "value", [0.5]).collect()}
    return {c: q.get(c) for c in cols}


def quantile_of(train: DataFrame, col: str, q: float) -> float | None:
    long = train.select(F.lit(col).alias("feature"), F.col(col).cast("double").alias("value"))
    rows = exact_quantiles(long, "feature", "value", [q]).collect()
    return rows[0]["quantile"] if rows else None


def mode_of(train: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, int]]:
    """Most frequent non-NULL training value per column, the smaller on a tie, with its count.
    Counts per (column, value) are aggregated in long form, so only distinct values travel."""
    if not cols:
        return {}
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols]
    long = train.select(F.inline(F.array(*entries))).where(F.col("value").isNotNull())
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("feature").agg(F.min_by(F.struct("value", "n"), F.struct(-F.col("n"), F.col("value"))).alias("b"))
    got = {r["feature"]: (r["b"]["value"], r["b"]["n"]) for r in best.collect()}
    return {c: got.get(c, (None, 0)) for c in cols}


@dataclass
class PreprocessModel:
    """Fitted preprocessing state (sized by the number of inputs)."""
    inputs: list[str]
    roles: dict[str, str]
    cap: float | None
    fill: dict[str, float | None]
    means: dict[str, float | None] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)
    ordered: list[str] = field(default_factory=list)
    variances: dict[str, float | None] = field(default_factory=dict)
    variance_kept: list[str] = field(default_factory=list)
    first_match: dict[str, str | None] = field(default_factory=dict)
    kept: list[str] = field(default_factory=list)

    # -------- column expressions
    def shaped(self, c: str) -> Column:
        """Value after the total-score, cap and log1p steps (before imputation)."""
        x = F.col(c).cast("double")
        if c == CAP_COLUMN and self.cap is not None:
            x = F.when(x > F.lit(self.cap), F.lit(self.cap)).otherwise(x)
        if self.roles[c] == "skewed":
            x = F.log1p(F.when(x < 0, F.lit(0.0)).otherwise(x))
        return x

    def imputed(self, c: str) -> Column:
        x = self.shaped(c)
        v = self.fill.get(c)
        return F.coalesce(x, F.lit(v)) if v is not None else x

    def standardized(self, c: str) -> Column:
        x = self.imputed(c)
        if self.roles[c] in ("continuous", "skewed"):
            return (x - F.lit(self.means[c] or 0.0)) / F.lit(self.scales[c])
        return x

    def transform_wide(self, df: DataFrame, cols: list[str] | None = None, keep=("stay_id", "split", "label")) -> DataFrame:
        prepared = with_model_inputs(df)
        cols = self.kept if cols is None else cols
        return prepared.select(*[k for k in keep if k in prepared.columns],
                               *[self.standardized(c).alias(c) for c in cols])

    def transform_long(self, df: DataFrame) -> DataFrame:
        wide = self.transform_wide(df)
        entries = [F.struct(F.lit(i).cast("int").alias("position"), F.lit(c).alias("feature"),
                            F.col(c).alias("value")) for i, c in enumerate(self.kept)]
        return wide.select("stay_id", "split", "label", F.inline(F.array(*entries)))

    # -------- persistence
    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "PreprocessModel":
        return cls(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "state string").coalesce(1).write.mode("errorifexists").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PreprocessModel":
        return cls.from_json(spark.read.json(path).first()["state"])


ROLE_ORDER = ["continuous", "skewed", "binary", "indicator"]


def fit_shape(df: DataFrame, train_filter: Column) -> tuple[PreprocessModel, DataFrame]:
    """Roles, cap and fill values; returns the partial model and the prepared frame."""
    prepared = with_model_inputs(df)
    train = prepared.where(train_filter)
    cols = input_columns(prepared)
    roles = infer_roles(train, cols)
    cap = quantile_of(train, CAP_COLUMN, CAP_QUANTILE) if CAP_COLUMN in cols else None
    model = PreprocessModel(inputs=cols, roles=roles, cap=cap, fill={})
    shaped = train.select(*[model.shaped(c).alias(c) for c in cols])
    med_cols = [c for c in cols if roles[c] in ("continuous", "skewed")]
    bin_cols = [c for c in cols if roles[c] == "binary"]
    fill = median_of(shaped, med_cols)
    fill.update({c: v for c, (v, _) in mode_of(shaped, bin_cols).items()})
    model.fill = fill
    return model, prepared


def fit(df: DataFrame, train_filter: Column, var_threshold: float = 0.01,
        corr_threshold: float = 0.95) -> PreprocessModel:
    """Fit the whole transform on the rows selected by ``train_filter``."""
    model, prepared = fit_shape(df, train_filter)
    train = prepared.where(train_filter)
    cols = model.inputs
    scaled = [c for c in cols if model.roles[c] in ("continuous", "skewed")]
    if scaled:
        imputed = train.select(*[model.imputed(c).alias(c) for c in scaled])
        st = {r["feature"]: r for r in column_stats(imputed, scaled, lambda v: [
            F.avg(v).alias("m"), F.stddev_pop(v).alias("s")])}
        for c in scaled:
            m, s = (st[c]["m"], st[c]["s"]) if c in st else (None, None)
            model.means[c] = float(m) if m is not None else None
            model.scales[c] = float(s) if s not in (None, 0.0) and s == s else 1.0
    model.ordered = [c for r in ROLE_ORDER for c in cols if model.roles[c] == r]
    wide = train.select(*[model.standardized(c).alias(c) for c in model.ordered])
    var = {r["feature"]: r["var"] for r in column_stats(wide, model.ordered, lambda v: [F.var_pop(v).alias("var")])}
    model.variances = {c: var.get(c) for c in model.ordered}
    model.variance_kept = [c for c in model.ordered
                           if model.variances[c] is not None and model.variances[c] > var_threshold]
    model.first_match, model.kept = correlation_filter(wide, model.variance_kept, corr_threshold)
    return model


def correlation_filter(wide: DataFrame, cols: list[str], threshold: float) -> tuple[dict, list[str]]:
    """Drop column j when |r| > threshold with any earlier column i (dropped or not)."""
    if not cols:
        return {}, []
    r = pearson(pairwise_sums(wide, [F.col(c) for c in cols])).collect()
    mat = {(x["a"], x["b"]): x["r"] for x in r}
    first = {}
    for j, c in enumerate(cols):
        first[c] = None
        for i in range(j):
            v = mat.get((i, j))
            if v is not None and abs(v) > threshold:
                first[c] = cols[i]
                break
    return first, [c for c in cols if first[c] is None]
