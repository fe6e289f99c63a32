"""Jobs of the weekly pipeline over the state panel.

Each job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame; jobs that publish a table write it under the session workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from episcope.operators import features as Fe
from episcope.operators import national as N
from episcope.operators import panel as P
from episcope.operators import weather as Wx
from episcope.session import log_path, run_path
from episcope.sources import publish_table, read_disease_csvs, read_table

DEFAULT_DISEASE = "lassa_fever"


def state_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state weekly panel computed from the landed LGA weekly counts."""
    return P.weekly_panel(read_table(spark, data_dir, "weekly_counts"))


def weekly_panel_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate LGA weekly counts and publish the state panel by disease and year.

    Bad rows go to a quarantine table; the panel overwrites its previous
    version, so a rerun on the same input gives the same table.
    """
    counts = read_table(spark, data_dir, "weekly_counts")
    _, quarantined = P.split_weekly_counts(counts)
    publish_table(quarantined, run_path(spark, "weekly_counts_quarantine", data_dir))
    panel = P.weekly_panel(counts)
    return publish_table(panel, run_path(spark, "panel", data_dir),
                         partition_by=("disease", "year")).select(*P.PANEL_COLUMNS)


def case_series(spark: SparkSession, data_dir: str, disease=DEFAULT_DISEASE, state=None,
                years=None) -> DataFrame:
    """Weekly case series of one disease, nationally or for one state."""
    return P.case_series(state_panel(spark, data_dir), disease, state, years)


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter values (states, diseases, years) of the panel."""
    return P.dimension_values(state_panel(spark, data_dir))


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-disease coverage of the panel."""
    return P.coverage(state_panel(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality checks over the raw LGA weekly counts."""
    return P.quality_report(read_table(spark, data_dir, "weekly_counts"))


def burden_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Burden per disease."""
    return P.burden_summary(state_panel(spark, data_dir))


def import_disease_csvs(spark: SparkSession, data_dir: str, files: dict[str, str]) -> DataFrame:
    """Load one CSV file of weekly counts per disease into one table, replacing it.

    ``files`` maps disease to path.  Diseases whose file is missing are skipped
    and listed in the table ``missing_csv_files`` beside the result.
    """
    rows, missing = read_disease_csvs(spark, files)
    report = spark.createDataFrame([(d, files[d]) for d in missing], "disease string, path string")
    publish_table(report, log_path(spark, "missing_csv_files", data_dir))
    return publish_table(rows, log_path(spark, "imported_weekly_counts", data_dir))


def weekly_situation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """National situation report per disease and week."""
    return P.situation_report(state_panel(spark, data_dir))


def seasonality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative seasonal profile per disease."""
    return P.seasonality_profile(state_panel(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Highest-burden states per disease."""
    return P.top_states(state_panel(spark, data_dir), k)


# ---------------------------------------------------------------- weather

def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded daily weather per location (undecodable payloads left out)."""
    return Wx.flatten_weather(read_table(spark, data_dir, "weather_payloads"))


def weekly_weather_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly weather per state (ISO weeks 1-52)."""
    return Wx.weekly_weather(daily_weather(spark, data_dir))


def weather_flatten_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode weather payloads to one row per location and day; quarantine bad bodies."""
    payloads = read_table(spark, data_dir, "weather_payloads")
    _, quarantined = Wx.decode_payloads(payloads)
    publish_table(quarantined, run_path(spark, "weather_quarantine", data_dir))
    return Wx.flatten_weather(payloads)


def weekly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the weekly weather table."""
    return publish_table(weekly_weather_table(spark, data_dir), run_path(spark, "weather", data_dir))


def weather_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly climatology per state and overall."""
    return Wx.weather_climatology(weekly_weather_table(spark, data_dir))


def weather_case_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of national weekly cases with mean rainfall, per disease."""
    return Wx.weather_correlation(state_panel(spark, data_dir),
                                  weekly_weather_table(spark, data_dir))


# ---------------------------------------------------------------- national series

def weekly_report_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned national weekly bulletins."""
    return N.normalize_weekly_reports(read_table(spark, data_dir, "weekly_reports"))


def daily_to_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily location reports rolled up to ISO weeks."""
    return N.daily_to_weekly(read_table(spark, data_dir, "daily_reports"))


def national_series_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonised national series (not published)."""
    return N.national_series(read_table(spark, data_dir, "weekly_reports"),
                             read_table(spark, data_dir, "daily_reports"))


def national_series_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the harmonised national series."""
    return publish_table(national_series_frame(spark, data_dir), run_path(spark, "national", data_dir),
                         partition_by=("disease",)).select(*N.NATIONAL_COLUMNS)


def fraction_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/15/15 chronological split of each national series."""
    return N.fraction_split(national_series_frame(spark, data_dir)).select(
        "disease", "source", "date", "position", "split")


def national_anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing mean, seasonal deviation and spike ratio of the national series."""
    return N.national_anomaly_features(national_series_frame(spark, data_dir)).select(
        "disease", "source", "date", "confirmed", "roll4_mean", "seasonal_dev", "spike_ratio",
        "cfr")


# ---------------------------------------------------------------- features

def filled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """State panel with weekly weather joined and filled."""
    return Fe.weather_panel(state_panel(spark, data_dir), weekly_weather_table(spark, data_dir))


def feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table with ``cfr`` and ``is_outbreak`` kept (not published)."""
    return Fe.feature_table(state_panel(spark, data_dir), weekly_weather_table(spark, data_dir))


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the per state-week feature table partitioned by disease."""
    features = feature_frame(spark, data_dir).select(*Fe.FEATURE_TABLE_COLUMNS)
    return publish_table(features, run_path(spark, "features", data_dir),
                         partition_by=("disease",)).select(*Fe.FEATURE_TABLE_COLUMNS)


def forecast_feature_build(spark: SparkSession, data_dir: str, weather: bool = True) -> DataFrame:
    """National forecasting features per disease."""
    return Fe.forecast_features(filled_panel(spark, data_dir), weather)


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """12-week feature sequences per national target week."""
    return Fe.make_sequences(forecast_feature_build(spark, data_dir))
