"""Exact quantiles by rank, distributed.

``percentile`` keeps every distinct value of a group in one buffer. Here each distinct value is
one row with its count, so a value that most rows share costs no more than a rare one, and a
running count over value ranges tells which positions it fills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions.ordering import global_rank


def exact_quantiles(long: DataFrame, group: str, value: str, qs: list[float],
                    ranges: int | None = None) -> DataFrame:
    """(group, q, quantile) for every group with at least one value that is neither NULL nor NaN.

    A quantile is interpolated linearly at position q * (m - 1) of the m sorted values, from 0.
    """
    counts = long.select(group, F.col(value).cast("double").alias("__v")) \
        .where(F.col("__v").isNotNull() & ~F.isnan("__v")).groupBy(group, "__v").agg(F.count(F.lit(1)).alias("__n"))
    ranked = global_rank(counts, ["__v"], "__place", running={"__upto": F.col("__n")}, partition_by=[group],
                         ranges=ranges)
    sizes = ranked.groupBy(F.col(group).alias("__g")).agg(F.max("__upto").alias("__m"))
    placed = ranked.join(sizes, F.col(group).eqNullSafe(F.col("__g")))

    def value_at(position):
        return F.min(F.when(F.col("__upto") > position, F.col("__v")))

    def quantile(q: float):
        at = F.lit(q) * (F.col("__m") - 1)
        low, high = value_at(F.floor(at)), value_at(F.ceil(at))
        return F.struct(F.lit(q).alias("q"), (low + F.max(at - F.floor(at)) * (high - low)).alias("quantile"))

    return placed.groupBy(group).agg(F.array(*[quantile(float(q)) for q in qs]).alias("__q")) \
        .select(group, F.inline("__q"))
