"""The portable linear model: standardiser, weights, bias and threshold as a small table.

The coefficient table has one row per model input, so it is read once into the driver and
compiled into column expressions; scoring and explanation then run as narrow projections
over the stays, with no join and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.functions.columns import sigmoid

UP = "↑ risk"
DOWN = "↓ risk"


@dataclass(frozen=True)
class LinearModel:
    positions: list[int]
    features: list[str]
    means: list[float]
    scales: list[float]
    weights: list[float]
    bias: float
    threshold: float

    @classmethod
    def from_table(cls, coefficients: DataFrame) -> "LinearModel":
        rows = sorted(coefficients.select("position", "feature", "mean", "scale", "weight", "bias",
                                          "threshold").collect(), key=lambda r: r["position"])
        return cls(
            positions=[int(r["position"]) for r in rows], features=[r["feature"] for r in rows],
            means=[float(r["mean"]) for r in rows],
            scales=[float(r["scale"]) if r["scale"] not in (0, None) else 1.0 for r in rows],
            weights=[float(r["weight"]) for r in rows],
            bias=float(rows[0]["bias"]) if rows else 0.0,
            threshold=float(rows[0]["threshold"]) if rows else 0.5,
        )

    def __len__(self) -> int:
        return len(self.features)


def aligned_values(df: DataFrame, model: LinearModel) -> list[tuple[Column, Column]]:
    """(value, filled) per model input: the column of that name when present and non-NULL,
    else the input's training mean."""
    cols = set(df.columns)
    out = []
    for name, mean in zip(model.features, model.means):
        if name in cols:
            raw = F.col(name).cast("double")
            out.append((F.coalesce(raw, F.lit(mean)), raw.isNull()))
        else:
            out.append((F.lit(mean), F.lit(True)))
    return out


def standardized(df: DataFrame, model: LinearModel) -> list[Column]:
    """z_j = (v_j - mean_j) / scale_j per input (scale 0 counts as 1)."""
    return [(v - F.lit(m)) / F.lit(s) for (v, _), m, s in zip(aligned_values(df, model), model.means,
                                                             model.scales)]


def align_inputs(df: DataFrame, model: LinearModel, key: str = "stay_id") -> DataFrame:
    """Long form: one row per stay and model input with the value used and a filled flag."""
    entries = [F.struct(F.lit(p).cast("int").alias("position"), F.lit(f).alias("feature"),
                        v.alias("value"), filled.alias("filled"))
               for p, f, (v, filled) in zip(model.positions, model.features, aligned_values(df, model))]
    return df.select(key, F.inline(F.array(*entries)))


def z_vector(df: DataFrame, model: LinearModel) -> Column:
    """The standardised inputs as one array column, in position order."""
    return F.array(*standardized(df, model))


def with_z(df: DataFrame, model: LinearModel, name: str = "z") -> DataFrame:
    """Add the z-vector once; scores and contributions are array expressions over it,
    which keeps generated code small for wide models."""
    return df.withColumn(name, z_vector(df, model))


def _lit_array(values, dtype: str = "double") -> Column:
    return F.array(*[F.lit(v) for v in values]).cast(f"array<{dtype}>")


def logit_of(z: Column, model: LinearModel) -> Column:
    """bias + sum_j w_j z_j."""
    terms = F.zip_with(z, _lit_array(model.weights), lambda a, w: a * w)
    return F.aggregate(terms, F.lit(model.bias), lambda acc, x: acc + x)


def logit(df: DataFrame, model: LinearModel) -> Column:
    return logit_of(z_vector(df, model), model)


def score(df: DataFrame, model: LinearModel, key: str = "stay_id") -> DataFrame:
    z = with_z(df.select(key, *[c for c in model.features if c in df.columns]), model)
    return z.select(key, logit_of(F.col("z"), model).alias("logit")) \
        .withColumn("score", sigmoid(F.col("logit")))


def contributions_of(z: Column, model: LinearModel, offsets: list[float] | None = None) -> Column:
    """Array of struct(position, feature, contribution) with contribution = w_j (z_j - offset_j)."""
    offsets = offsets or [0.0] * len(model)
    zipped = F.arrays_zip(z.alias("z"), _lit_array(model.weights).alias("w"),
                          _lit_array(offsets).alias("o"), _lit_array(model.positions, "int").alias("p"),
                          _lit_array(model.features, "string").alias("f"))
    return F.transform(zipped, lambda e: F.struct(
        e["p"].alias("position"), e["f"].alias("feature"),
        (e["w"] * (e["z"] - e["o"])).alias("contribution")))


def contributions_array(df: DataFrame, model: LinearModel, offsets: list[float] | None = None) -> Column:
    return contributions_of(z_vector(df, model), model, offsets)


def train_average_z(train: DataFrame, model: LinearModel) -> list[float]:
    """Average z_j over training rows: one aggregate row sized by the number of inputs."""
    if len(model) == 0:
        return []
    z = with_z(train, model).select(*[F.col("z")[i].alias(f"z{i}") for i in range(len(model))])
    row = z.agg(*[F.avg(f"z{i}").alias(f"z{i}") for i in range(len(model))]).collect()[0]
    return [float(row[f"z{i}"]) if row[f"z{i}"] is not None else 0.0 for i in range(len(model))]


def top_k(contribs: Column, k: int) -> Column:
    """The k entries with the largest |contribution|, ties by lower position (no shuffle)."""
    keyed = F.transform(contribs, lambda e: F.struct(
        (-F.abs(e["contribution"])).alias("k"), e["position"].alias("position"),
        e["feature"].alias("feature"), e["contribution"].alias("contribution")))
    return F.slice(F.array_sort(keyed), 1, k)


def reasons(contribs: Column, k: int = 3) -> Column:
    """Top-k reasons as struct(feature, shap_value rounded to 4 dp, direction)."""
    return F.transform(top_k(contribs, k), lambda e: F.struct(
        e["feature"].alias("feature"), F.round(e["contribution"], 4).alias("shap_value"),
        F.when(e["contribution"] > 0, F.lit(UP)).otherwise(F.lit(DOWN)).alias("direction")))
