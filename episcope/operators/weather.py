"""Weather payload decoding and weekly weather aggregates.

Payloads are monthly JSON responses per location with parallel daily arrays.
They are decoded with ``from_json`` and exploded with ``inline(arrays_zip)``
inside the JVM; duplicates are resolved by a partial-aggregating ``max`` over
a struct, not by a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episcope.functions import iso_week, iso_year
from episcope.sources.schemas import WEATHER_BODY


def decode_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split payloads into (decoded, quarantined); a body without ``daily`` is quarantined."""
    decoded = payloads.withColumn("_body", F.from_json("body", WEATHER_BODY))
    ok = F.col("_body.daily").isNotNull() & F.col("_body.daily.time").isNotNull()
    quarantined = (decoded.filter(~ok | F.col("_body").isNull()).drop("_body")
                   .withColumn("reason", F.lit("undecodable or error payload")))
    return decoded.filter(ok), quarantined


def flatten_weather(payloads: DataFrame) -> DataFrame:
    """One row per (location, day) with temperature and rain.

    When several payloads cover the same day the latest ``requested_at``
    wins, then the larger temperature, then the larger rain (nulls last).
    """
    decoded, _ = decode_payloads(payloads)
    days = decoded.select(
        "location", "state", "requested_at",
        F.inline(F.arrays_zip(
            F.col("_body.daily.time").alias("t"),
            F.col("_body.daily.temperature_2m_mean").alias("temp"),
            F.col("_body.daily.precipitation_sum").alias("rain"))))
    days = days.select("location", "state", "requested_at",
                       F.try_to_date("t", "yyyy-MM-dd").alias("day"),
                       F.col("temp").alias("temp_mean"), "rain").filter(F.col("day").isNotNull())
    best = days.groupBy("location", "day").agg(
        F.max(F.struct("requested_at", "temp_mean", "rain", "state")).alias("_w"))
    return best.select("location", F.col("_w.state").alias("state"), "day",
                       F.col("_w.temp_mean").alias("temp_mean"), F.col("_w.rain").alias("rain"))


def weekly_weather(daily: DataFrame, keep_week_53: bool = False) -> DataFrame:
    """Mean daily temperature and summed rain per state and ISO week.

    Locations are first averaged per state and day; ISO week 53 is dropped
    unless ``keep_week_53``; ``year`` is the ISO year.
    """
    per_day = daily.groupBy("state", "day").agg(
        F.avg("temp_mean").alias("temp"), F.avg("rain").alias("rain"))
    weeks = per_day.select("state", "temp", "rain", iso_year("day").alias("year"),
                           iso_week("day").alias("week"))
    if not keep_week_53:
        weeks = weeks.filter(F.col("week") <= 52)
    return weeks.groupBy("year", "week", "state").agg(
        F.avg("temp").alias("temp_mean"),
        F.coalesce(F.sum("rain"), F.lit(0.0)).alias("rainfall_sum"))


def weather_climatology(weekly: DataFrame) -> DataFrame:
    """Mean weekly temperature and rain per (state, week number), plus an all-state row per week."""
    per_state = weekly.groupBy("state", "week").agg(
        F.avg("temp_mean").alias("temp_mean"), F.avg("rainfall_sum").alias("rainfall_sum"))
    overall = per_state.groupBy("week").agg(
        F.avg("temp_mean").alias("temp_mean"), F.avg("rainfall_sum").alias("rainfall_sum"))
    return per_state.unionByName(
        overall.select(F.lit(None).cast("string").alias("state"), "week", "temp_mean",
                       "rainfall_sum")).select("state", F.col("week").cast("int"),
                                               "temp_mean", "rainfall_sum")


def weather_correlation(panel: DataFrame, weekly: DataFrame) -> DataFrame:
    """Pearson r between national weekly confirmed and mean rain across states.

    Both sides are reduced to (year, week) grain before the inner join.
    """
    cases = panel.groupBy("disease", "year", "week").agg(
        F.sum("confirmed").cast("double").alias("cases"))
    rain = weekly.groupBy("year", "week").agg(F.avg("rainfall_sum").alias("rain"))
    joined = cases.join(rain, ["year", "week"], "inner")
    r = F.corr("cases", "rain")
    return joined.groupBy("disease").agg(F.count("*").alias("weeks"), r.alias("_r")).select(
        "disease", "weeks",
        F.when(F.col("_r").isNotNull() & ~F.isnan("_r"), F.bround("_r", 3)).alias("r"))
