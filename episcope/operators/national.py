"""National weekly series: bulletin cleaning, daily roll-ups, harmonisation and labels.

Series windows are partitioned by (disease, source): one national series is
about 52 rows a year, so each window partition stays small however large the
underlying feeds grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episcope.functions import cfr, iso_monday, iso_week, iso_year, strip, sum0

NATIONAL_COLUMNS = ["disease", "date", "year", "week", "confirmed", "suspected", "deaths",
                    "cfr", "is_outbreak", "is_modeled", "source"]


def _nan_to_null(c: str):
    return F.when(~F.isnan(F.col(c)), F.col(c))


def normalize_weekly_reports(reports: DataFrame) -> DataFrame:
    """Clean national bulletins: drop undated weeks, keep weeks 1-52, zero missing counts.

    NaN is treated as null; exact repeats count once; ``date`` is the Monday
    of the ISO week.
    """
    cleaned = reports.select(
        "disease", *[_nan_to_null(c).alias(c) for c in
                     ("epi_year", "epi_week", "confirmed_cases", "suspected_cases", "deaths")]
    ).dropDuplicates()
    kept = cleaned.filter(F.col("epi_year").isNotNull() & F.col("epi_week").isNotNull()
                          & F.col("epi_week").between(1, 52))
    year, week = F.col("epi_year").cast("int"), F.col("epi_week").cast("int")
    return kept.select(
        "disease", iso_monday(year, week).alias("date"), year.alias("year"), week.alias("week"),
        F.coalesce(F.col("confirmed_cases"), F.lit(0.0)).cast("long").alias("confirmed"),
        F.coalesce(F.col("suspected_cases"), F.lit(0.0)).cast("long").alias("suspected"),
        F.coalesce(F.col("deaths"), F.lit(0.0)).cast("long").alias("deaths"))


def daily_to_weekly(daily: DataFrame) -> DataFrame:
    """Sum daily location reports per ISO week and clip net negative totals at 0.

    Exact repeats count once; the location is compared stripped and
    upper-cased; undated rows are dropped; weeks 1-52 are kept; clipping
    happens after summing.
    """
    rows = daily.dropDuplicates().select(
        "disease", F.upper(strip("location")).alias("location"),
        F.try_to_date(strip("date"), "yyyy-MM-dd").alias("_day"), "new_cases", "new_deaths"
    ).filter(F.col("_day").isNotNull())
    rows = rows.select("disease", "location", iso_year("_day").alias("year"),
                       iso_week("_day").alias("week"), "new_cases", "new_deaths")
    rows = rows.filter(F.col("week") <= 52)
    agg = rows.groupBy("disease", "location", "year", "week").agg(
        F.greatest(F.coalesce(F.sum("new_cases"), F.lit(0.0)), F.lit(0.0)).alias("c"),
        F.greatest(F.coalesce(F.sum("new_deaths"), F.lit(0.0)), F.lit(0.0)).alias("d"))
    return agg.select("disease", "location", iso_monday("year", "week").alias("date"),
                      "year", "week", F.col("c").cast("long").alias("confirmed"),
                      F.lit(0).cast("long").alias("suspected"),
                      F.col("d").cast("long").alias("deaths"))


def _series_order(*keys: str):
    return Window.partitionBy(*keys).orderBy("date", "year", "week", "confirmed", "suspected",
                                             "deaths")


def label_spikes(series: DataFrame, keys=("disease", "source"), n: int = 9, k: float = 1.5,
                 floor: float = 3.0) -> DataFrame:
    """Flag weeks far above their centred rolling median.

    residual = confirmed - median of the centred ``n``-row window (cut at the
    ends, null with fewer than 3 values); outbreak when residual >
    max(mean + k * sample std of the series' residuals, floor).
    """
    half = n // 2
    w = _series_order(*keys).rowsBetween(-half, half)
    vals = F.array_sort(F.collect_list(F.col("confirmed").cast("double")).over(w))
    size = F.size(vals)
    mid = F.element_at(vals, (size / 2).cast("int") + 1)
    lower_mid = F.element_at(vals, F.greatest((size / 2).cast("int"), F.lit(1)))
    median = F.when(size % 2 == 1, mid).otherwise((mid + lower_mid) / 2.0)
    with_res = series.withColumn(
        "_residual", F.when(size >= 3, F.col("confirmed") - median))
    g = Window.partitionBy(*keys)
    cut = F.greatest(F.avg("_residual").over(g) + k * F.stddev_samp("_residual").over(g),
                     F.lit(floor))
    return with_res.withColumn(
        "is_outbreak", F.when(F.col("_residual") > cut, 1).otherwise(0)).drop("_residual")


def national_series(reports: DataFrame, daily: DataFrame) -> DataFrame:
    """Harmonised national series from bulletins and rolled-up daily feeds.

    Both feeds are brought to one schema with provenance (``source``), a
    fatality rate, the spike label and ``is_modeled = false``.
    """
    weekly = normalize_weekly_reports(reports).withColumn("source", F.lit("weekly_reports"))
    rolled = (daily_to_weekly(daily).groupBy("disease", "year", "week")
              .agg(sum0("confirmed").alias("confirmed"), sum0("suspected").alias("suspected"),
                   sum0("deaths").alias("deaths"))
              .withColumn("date", iso_monday("year", "week"))
              .withColumn("source", F.lit("daily_reports")))
    cols = ["disease", "date", "year", "week", "confirmed", "suspected", "deaths", "source"]
    both = weekly.select(*cols).unionByName(rolled.select(*cols))
    labelled = label_spikes(both)
    return labelled.select(
        "disease", "date", "year", "week", "confirmed", "suspected", "deaths",
        cfr("deaths", "confirmed").alias("cfr"), "is_outbreak",
        F.lit(False).alias("is_modeled"), "source")


def fraction_split(series: DataFrame, keys=("disease", "source"),
                   cuts: tuple[float, float] = (0.70, 0.85)) -> DataFrame:
    """Chronological train/val/test split of each series at ``int(n * cut)``."""
    w = _series_order(*keys)
    n = F.count("*").over(Window.partitionBy(*keys))
    pos = (F.row_number().over(w) - 1).cast("long")
    out = series.withColumn("position", pos).withColumn("_n", n)
    return out.withColumn(
        "split", F.when(F.col("position") < F.floor(F.col("_n") * cuts[0]), "train")
        .when(F.col("position") < F.floor(F.col("_n") * cuts[1]), "val").otherwise("test")
    ).drop("_n")


def national_anomaly_features(series: DataFrame, keys=("disease", "source")) -> DataFrame:
    """Trailing 4-row mean including the current week, seasonal deviation and spike ratio."""
    w = _series_order(*keys)
    roll = F.avg(F.col("confirmed").cast("double")).over(w.rowsBetween(-3, 0))
    season = F.avg(F.col("confirmed").cast("double")).over(Window.partitionBy(*keys, "week"))
    return (series.withColumn("roll4_mean", roll)
            .withColumn("seasonal_dev", F.col("confirmed") - season)
            .withColumn("spike_ratio", F.col("confirmed") / (F.col("roll4_mean") + 1)))
