"""Audit of charted readings before features are built from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow import presets
from riskflow.functions.columns import literal_map


def vital_quality(events: DataFrame, stays: DataFrame) -> DataFrame:
    """Per vital item, how many readings are unusable, misplaced or would be altered by clamping.

    ``repeated`` counts rows beyond the first of equal rows; every other count includes them. A reading can
    count in several. Fahrenheit readings are judged by the Celsius range after conversion.
    """
    charted = events.where(F.col("itemid").isin(list(presets.VITAL_ITEMS)))
    # Equal rows are counted once and weighted from here on.
    rows = charted.groupBy(*charted.columns).agg(F.count("*").alias("n"))
    known = stays.select(F.col("stay_id").alias("known_stay"), "intime", "outtime")
    rows = rows.join(known, F.col("stay_id") == F.col("known_stay"), "left")
    names = {i: "temp_c" if name == "temp_f" else name for i, name in presets.VITAL_ITEMS.items()}
    low, high = (literal_map({i: presets.CLIP_RANGES[name][end] for i, name in names.items()})[F.col("itemid").cast("int")]
                 for end in (0, 1))
    number = F.when(~F.isnan("valuenum"), F.col("valuenum"))
    fahrenheit = F.col("itemid").isin([i for i, name in presets.VITAL_ITEMS.items() if name == "temp_f"])
    number = F.when(fahrenheit, (number - 32) * 5 / 9).otherwise(number)

    def readings(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    counts = rows.groupBy(F.col("itemid").cast("long").alias("itemid")).agg(
        F.sum("n").alias("readings"), F.sum(F.col("n") - 1).alias("repeated"),
        readings(number.isNull()).alias("non_numeric"), readings(number < low).alias("too_low"),
        readings(number > high).alias("too_high"), readings(F.col("known_stay").isNull()).alias("unknown_stay"),
        readings((F.col("charttime") < F.col("intime")) | (F.col("charttime") > F.col("outtime"))).alias("outside_stay"))
    numeric = F.nullif(F.col("readings") - F.col("non_numeric"), F.lit(0))
    return counts.withColumn("altered_share", (F.col("too_low") + F.col("too_high")) / numeric)
