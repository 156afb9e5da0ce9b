"""Column-expression helpers shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def hours(n: float) -> Column:
    """A day-time interval of ``n`` hours."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(n) * 3600.0))


def between_closed(ts: Column | str, start: Column | str, end: Column | str) -> Column:
    """start <= ts <= end (both ends included)."""
    ts, start, end = (F.col(c) if isinstance(c, str) else c for c in (ts, start, end))
    return (ts >= start) & (ts <= end)


def in_left_open(ts: Column | str, start: Column | str, end: Column | str) -> Column:
    """start < ts <= end; NULL ts gives false."""
    ts, start, end = (F.col(c) if isinstance(c, str) else c for c in (ts, start, end))
    return F.coalesce((ts > start) & (ts <= end), F.lit(False))


def literal_map(mapping: Mapping) -> Column:
    """A literal MapType column from a small Python dict (code dictionaries)."""
    items = []
    for k, v in mapping.items():
        items.extend([F.lit(k), F.lit(v)])
    return F.create_map(*items)


def clamp(value: Column, lo: Column, hi: Column) -> Column:
    """Clamp into [lo, hi]; NULL stays NULL (unlike least/greatest, which skip NULLs)."""
    return F.when(value < lo, lo).when(value > hi, hi).otherwise(value)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den with a zero or NULL denominator giving 0."""
    return F.when(F.coalesce(den, F.lit(0)) == 0, F.lit(0.0)).otherwise(num / den)


def risk_level(score: Column, high: float = 0.20, medium: float = 0.10) -> Column:
    """HIGH / MEDIUM / LOW on the unrounded score; NULL stays NULL."""
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score >= high, F.lit("HIGH"))
        .when(score >= medium, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def seeded_unit(seed: int, *cols: str) -> Column:
    """A pseudo-random number in [0, 1) from a seed and row ids, independent of partitioning.

    Uses the first 13 hex digits of md5("seed:id") so the draw is reproducible anywhere.
    """
    key = F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(key), 1, 13), 16, 10).cast("double") / float(16**13)


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))
