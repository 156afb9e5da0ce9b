"""Global order without a single-partition window.

A window with no partition key runs on one task. ``global_rank`` instead range-partitions the
rows on the *composite* key, so a value that holds a large share of rows is still split by the
tie-breaking columns, and numbers them per range. Counts per range, a table sized by the number
of partitions, then shift each range to its place. Spark chooses the number of ranges: the
session's shuffle partitions, merged where they are small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.functions.stages import store


def global_rank(df: DataFrame, order_cols: list[str], rank_col: str = "position",
                running: dict[str, Column] | None = None, partition_by: list[str] | None = None,
                ranges: int | None = None) -> DataFrame:
    """Add a 1-based position in ascending ``order_cols`` order, and optionally running sums
    (inclusive) of the given numeric expressions in that order.

    ``partition_by`` names groups (a label, a split) that are ranked separately; the ranges
    still split each group, so no group lands in one task. Rows with equal ``order_cols`` are
    numbered in any order. ``ranges`` fixes the number of ranges.
    """
    running = running or {}
    part = list(partition_by or [])
    by_key = [*part, *order_cols]
    ranged = df.repartitionByRange(*by_key) if ranges is None else df.repartitionByRange(ranges, *by_key)
    in_range = Window.partitionBy(*part, "__range").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("__range", F.spark_partition_id()).withColumns(
        {rank_col: F.count(F.lit(1)).over(in_range), **{k: F.sum(v).over(in_range) for k, v in running.items()}})
    # Stored, because the ranges of a second run may be cut elsewhere.
    local = store(local, "ranked")

    totals = [rank_col, *running]
    # In a running sum the row with the highest position holds the total of its range.
    ends = local.groupBy(*part, "__range").agg(F.max_by(F.struct(*totals), rank_col).alias("__end"))
    earlier = Window.partitionBy(*part).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ends.select(F.col("__range").alias("__r"), *[F.col(c).alias(f"__p{i}") for i, c in enumerate(part)],
                         *[F.coalesce(F.sum(f"__end.{c}").over(earlier), F.lit(0)).alias(f"__s{i}")
                           for i, c in enumerate(totals)])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"__p{i}")) for i, c in enumerate(part)],
                  F.col("__range") == F.col("__r"))
    return local.join(shifts, same).select(
        *[c for c in df.columns if c not in totals],
        *[(F.col(c) + F.col(f"__s{i}")).alias(c) for i, c in enumerate(totals)])
