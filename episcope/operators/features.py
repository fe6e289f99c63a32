"""Model features of the weekly pipeline: weather join, lags, rolling stats, sequences.

Windows are always partitioned by the series key (disease, state) or
(disease) for national series, whose partitions are bounded by the weeks in
the time span.  Per-disease statistics (weather fill, state codes) are
aggregated and joined back instead of windowed over a whole disease.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episcope.functions import cyclical

LAGS = (1, 2, 3, 4, 8, 12)
NATIONAL_LAGS = (1, 2, 4, 8, 12)
FEATURE_TABLE_COLUMNS = [
    "disease", "state", "date", "year", "week", "confirmed", "lag_1", "lag_2", "lag_3",
    "lag_4", "lag_8", "lag_12", "roll4_mean", "roll4_std", "seasonal_dev", "woy_sin",
    "woy_cos", "temp_mean", "rainfall_sum", "state_code", "split"]
FORECAST_FEATURE_COLUMNS = [
    "disease", "date", "year", "week", "confirmed", "is_outbreak", "lag_1", "lag_2", "lag_4",
    "lag_8", "lag_12", "roll4_mean", "roll4_std", "woy_sin", "woy_cos", "temp_mean",
    "rainfall_sum"]
# Per-step feature order of the sequence tensor.
SEQUENCE_FEATURES = ["lag_1", "lag_2", "lag_4", "lag_8", "lag_12", "roll4_mean", "roll4_std",
                     "woy_sin", "woy_cos", "temp_mean", "rainfall_sum", "confirmed"]


def join_weather(panel: DataFrame, weekly: DataFrame) -> DataFrame:
    """Left equi-join of the panel to weekly weather on (year, week, state).

    No broadcast hint: the planner broadcasts the weather side only when its
    measured size is under ``spark.sql.autoBroadcastJoinThreshold``.
    """
    return panel.join(weekly.select("year", "week", "state", "temp_mean", "rainfall_sum"),
                      ["year", "week", "state"], "left")


def impute_weather(df: DataFrame, by: Sequence[str] = ("disease", "week")) -> DataFrame:
    """Fill missing weather with the mean of the same week number over the disease."""
    means = df.groupBy(*by).agg(F.avg("temp_mean").alias("_t"),
                                F.avg("rainfall_sum").alias("_r"))
    return (df.join(means, list(by), "left")
            .withColumn("temp_mean", F.coalesce("temp_mean", "_t"))
            .withColumn("rainfall_sum", F.coalesce("rainfall_sum", "_r")).drop("_t", "_r"))


def with_lags(df: DataFrame, keys: Sequence[str], lags: Sequence[int] = LAGS,
              col: str = "confirmed", order: str = "date") -> DataFrame:
    """``lag_k`` = value ``k`` rows earlier in the series (rows, not weeks)."""
    w = Window.partitionBy(*keys).orderBy(order)
    for k in lags:
        df = df.withColumn(f"lag_{k}", F.lag(F.col(col).cast("double"), k).over(w))
    return df


def with_past_rolling(df: DataFrame, keys: Sequence[str], n: int = 4, col: str = "confirmed",
                      order: str = "date") -> DataFrame:
    """Mean and sample std of the ``n`` previous rows; null unless all ``n`` exist."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-n, -1)
    x = F.col(col).cast("double")
    full = F.count(x).over(w) == n
    return (df.withColumn(f"roll{n}_mean", F.when(full, F.avg(x).over(w)))
            .withColumn(f"roll{n}_std", F.when(full, F.stddev_samp(x).over(w))))


def with_seasonal_deviation(df: DataFrame, keys: Sequence[str], col: str = "confirmed",
                            week: str = "week") -> DataFrame:
    """Value minus the series' mean for the same week number over all years."""
    w = Window.partitionBy(*keys, week)
    return df.withColumn("seasonal_dev", F.col(col) - F.avg(F.col(col).cast("double")).over(w))


def with_week_cycle(df: DataFrame, week: str = "week", period: float = 52.0) -> DataFrame:
    s, c = cyclical(week, period)
    return df.withColumn("woy_sin", s).withColumn("woy_cos", c)


def encode_category(df: DataFrame, col: str, by: Sequence[str] = ("disease"),
                    out: str | None = None) -> DataFrame:
    """Zero-based code of ``col`` in ascending order within ``by``; null gives -1.

    The ranking runs on the distinct values only and is joined back.
    """
    by = [by] if isinstance(by, str) else list(by)
    out = out or f"{col}_code"
    values = df.select(*by, col).filter(F.col(col).isNotNull()).distinct()
    codes = values.withColumn(
        out, (F.dense_rank().over(Window.partitionBy(*by).orderBy(col)) - 1).cast("int"))
    return (df.join(codes, by + [col], "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(-1)).cast("int")))


def split_by_year(df: DataFrame, train: tuple[int, int] = (2015, 2021), val: int = 2022,
                  year: str = "year", out: str = "split") -> DataFrame:
    """'train' inside the training years, 'val' for the validation year, else 'test'."""
    y = F.col(year)
    return df.withColumn(out, F.when(y.between(*train), "train")
                         .when(y == val, "val").otherwise("test"))


def weather_panel(panel: DataFrame, weekly: DataFrame) -> DataFrame:
    """Panel rows with weekly weather joined and gaps filled."""
    return impute_weather(join_weather(panel, weekly))


def feature_table(panel: DataFrame, weekly: DataFrame) -> DataFrame:
    """Per state-week features; rows without ``lag_12`` or ``roll4_std`` are dropped.

    Keeps ``cfr`` and ``is_outbreak`` beside the published feature columns
    so that the anomaly jobs can read them.
    """
    keys = ("disease", "state")
    df = weather_panel(panel, weekly)
    df = with_lags(df, keys)
    df = with_past_rolling(df, keys)
    df = with_seasonal_deviation(df, keys)
    df = with_week_cycle(df)
    df = encode_category(df, "state", "disease", "state_code")
    df = split_by_year(df)
    df = df.filter(F.col("lag_12").isNotNull() & F.col("roll4_std").isNotNull())
    return df.select(*FEATURE_TABLE_COLUMNS, "cfr", "is_outbreak")


def national_weekly(filled: DataFrame) -> DataFrame:
    """National series per (disease, date): summed cases, mean weather, any outbreak."""
    return filled.groupBy("disease", "date").agg(
        F.sum("confirmed").cast("long").alias("confirmed"),
        F.avg("temp_mean").alias("temp_mean"), F.avg("rainfall_sum").alias("rainfall_sum"),
        F.max("is_outbreak").cast("int").alias("is_outbreak"),
        F.min("year").cast("int").alias("year"), F.min("week").cast("int").alias("week"))


def forecast_features(filled: DataFrame, weather: bool = True) -> DataFrame:
    """National forecasting features per disease; incomplete rows are dropped."""
    df = national_weekly(filled)
    if not weather:
        df = (df.withColumn("temp_mean", F.lit(None).cast("double"))
              .withColumn("rainfall_sum", F.lit(None).cast("double")))
    df = with_lags(df, ["disease"], NATIONAL_LAGS)
    df = with_past_rolling(df, ["disease"])
    df = with_week_cycle(df)
    required = [f"lag_{k}" for k in NATIONAL_LAGS] + ["roll4_mean", "roll4_std"]
    if weather:
        required += ["temp_mean", "rainfall_sum"]
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond).select(*FORECAST_FEATURE_COLUMNS)


def make_sequences(df: DataFrame, features: Sequence[str] = SEQUENCE_FEATURES,
                   keys: Sequence[str] = ("disease",), length: int = 12,
                   target: str = "confirmed", order: str = "date") -> DataFrame:
    """Pair each row with the feature vectors of its ``length`` preceding rows.

    Rows with fewer than ``length`` earlier rows yield nothing.  The split is
    that of the target's year.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-length, -1)
    step = F.array(*[F.col(c).cast("double") for c in features])
    seq = df.withColumn("steps", F.collect_list(step).over(w))
    seq = seq.filter(F.size("steps") == length)
    seq = split_by_year(seq)
    return seq.select(*keys, "date", F.col(target).cast("long").alias("target"), "split",
                      "steps")
