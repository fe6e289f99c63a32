"""The state-level weekly panel and the reports read from it.

The panel has one row per (disease, state, ISO-week Monday) and is built from
the LGA weekly counts.  Every report here is a grouped aggregate that Spark
runs as a partial (map-side) aggregate, one exchange on the grouping keys and
a final aggregate; none needs a window over the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episcope.functions import cfr, iso_week, iso_year, strict_iso_date, sum0

PANEL_COLUMNS = ["disease", "state", "date", "year", "week", "suspected", "confirmed",
                 "deaths", "cfr", "is_outbreak"]


def split_weekly_counts(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw LGA weekly counts into (valid rows, quarantined rows).

    A row is quarantined when disease, state or date is null or the date is
    not ``yyyy-mm-dd`` text of a real day.
    """
    parsed = counts.withColumn("_day", strict_iso_date("date"))
    bad = (F.col("disease").isNull() | F.col("state").isNull() | F.col("_day").isNull())
    return (parsed.filter(~bad),
            parsed.filter(bad).drop("_day").withColumn("reason", F.lit("bad key or date")))


def weekly_panel(counts: DataFrame) -> DataFrame:
    """State weekly panel from raw LGA weekly counts.

    Exact repeated rows count once; counts are summed over the state's LGAs
    with nulls skipped (an all-null sum is 0); ``is_outbreak`` is 1 when any
    contributing row is 1; ``year``/``week`` are the ISO year and week of the
    date (week 53 kept); ``cfr`` is deaths/confirmed half-even to 4 places.
    """
    valid, _ = split_weekly_counts(counts.dropDuplicates())
    agg = (valid.groupBy("disease", "state", F.col("_day").alias("date"))
           .agg(sum0("suspected").alias("suspected"),
                sum0("confirmed").alias("confirmed"),
                sum0("deaths").alias("deaths"),
                F.coalesce(F.max("is_outbreak"), F.lit(0)).cast("int").alias("is_outbreak")))
    return agg.select(
        "disease", "state", "date", iso_year("date").alias("year"),
        iso_week("date").alias("week"), "suspected", "confirmed", "deaths",
        cfr("deaths", "confirmed").alias("cfr"),
        F.when(F.col("is_outbreak") > 0, 1).otherwise(0).alias("is_outbreak"))


def _is_all(value) -> bool:
    return value is None or (isinstance(value, str) and value.strip().lower() in ("", "all"))


def _year_bounds(years) -> tuple[int, int] | None:
    """(first, last) from a year, a 'yyyy' or 'yyyy-yyyy' text, or a pair; None if unusable."""
    if years is None:
        return None
    if isinstance(years, (tuple, list)) and len(years) == 2:
        try:
            a, b = int(years[0]), int(years[1])
        except (TypeError, ValueError):
            return None
        return (min(a, b), max(a, b))
    if isinstance(years, int):
        return (years, years)
    text = str(years).strip()
    if text.isdigit():
        return (int(text), int(text))
    parts = [p.strip() for p in text.split("-")]
    if len(parts) == 2 and all(p.isdigit() for p in parts):
        a, b = int(parts[0]), int(parts[1])
        return (min(a, b), max(a, b))
    return None


def scope(df: DataFrame, disease=None, state=None, years=None,
          year_col: str = "year") -> DataFrame:
    """Equality filters on disease and state and an inclusive year range.

    ``'all'``, empty or ``None`` means no filter; a non-numeric period is
    ignored.  The filters are plain predicates, so they reach the scan.
    """
    if not _is_all(disease):
        df = df.filter(F.col("disease") == disease)
    if not _is_all(state):
        df = df.filter(F.col("state") == state)
    bounds = _year_bounds(years)
    if bounds is not None:
        df = df.filter(F.col(year_col).between(*bounds))
    return df


def case_series(panel: DataFrame, disease=None, state=None, years=None) -> DataFrame:
    """Per-date sums of the matching panel rows with the fatality rate of the sums."""
    rows = scope(panel, disease, state, years)
    agg = rows.groupBy("date").agg(
        F.min("week").alias("week"), sum0("confirmed").alias("confirmed"),
        sum0("suspected").alias("suspected"), sum0("deaths").alias("deaths"))
    return agg.select(
        "date", F.col("week").cast("int").alias("week"), F.col("confirmed").alias("cases"),
        "confirmed", "suspected", "deaths", cfr("deaths", "confirmed").alias("cfr"))


def summary(panel: DataFrame, alerts: DataFrame | None, disease=None, state=None,
            year: int = 2024) -> DataFrame:
    """One row of headline figures; zeros when nothing matches.

    ``anomalies`` counts flagged alert rows of ISO year ``year``.
    """
    rows = scope(panel, disease, state)
    totals = rows.agg(
        sum0("confirmed").alias("total_confirmed"), sum0("deaths").alias("_deaths"),
        F.count_distinct(F.when(F.col("confirmed") > 0, F.col("state"))).alias("states_affected"))
    if alerts is None:
        flagged = totals.sparkSession.range(1).select(F.lit(0).cast("long").alias("anomalies"))
    else:
        flagged = (scope(alerts, disease, state)
                   .filter(F.col("is_anomaly") & (F.col("year") == year))
                   .agg(F.count("*").cast("long").alias("anomalies")))
    # ``flagged`` is a one-row aggregate, attached as a scalar subquery.
    return totals.select(
        F.col("total_confirmed").cast("long"),
        cfr("_deaths", "total_confirmed").alias("cfr"),
        F.col("states_affected").cast("long"), flagged.scalar().cast("long").alias("anomalies"))


def dimension_values(panel: DataFrame,
                     dimensions: Sequence[str] = ("state", "disease", "year")) -> DataFrame:
    """Sorted distinct filter values per dimension, with a 1-based ordinal.

    Years sort numerically, text by code point.  The distinct values of a
    dimension are few, so the ordinal window runs on a tiny aggregate.
    """
    parts = []
    for dim in dimensions:
        values = panel.select(F.col(dim).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
        numeric = dict(panel.dtypes)[dim] in ("int", "bigint", "smallint", "tinyint")
        order = F.col("_v") if numeric else F.col("_v").cast("binary")
        parts.append(values.select(
            F.lit(dim).alias("dimension"), F.col("_v").cast("string").alias("value"),
            F.row_number().over(Window.partitionBy(F.lit(dim)).orderBy(order))
            .cast("int").alias("ordinal")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def coverage(panel: DataFrame) -> DataFrame:
    """Per-disease coverage: rows, date span, states, totals, yearly mean, outbreak weeks."""
    return panel.groupBy("disease").agg(
        F.count("*").alias("rows"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"), F.count_distinct("state").alias("states"),
        sum0("confirmed").alias("confirmed_total"),
        F.count_distinct("year").alias("_years"),
        F.count_if(F.col("is_outbreak") == 1).alias("outbreak_weeks"),
    ).select("disease", "rows", "first_date", "last_date", "states", "confirmed_total",
             (F.col("confirmed_total") / F.col("_years")).alias("confirmed_per_year"),
             F.col("outbreak_weeks").cast("long"))


def quality_report(counts: DataFrame) -> DataFrame:
    """Data-quality checks over raw rows in one aggregate pass, then unpivoted.

    Null counts per column, impossible count relations (a null side is not
    counted) and repeated rows (rows minus distinct rows).
    """
    checks: list[tuple[str, Column]] = [
        (f"null:{c}", F.count_if(F.col(c).isNull())) for c in counts.columns]
    checks += [
        ("suspected_negative", F.count_if(F.col("suspected") < 0)),
        ("confirmed_gt_suspected", F.count_if(F.col("confirmed") > F.col("suspected"))),
        ("deaths_gt_confirmed", F.count_if(F.col("deaths") > F.col("confirmed"))),
    ]
    names = [f"c{i}" for i in range(len(checks))]
    totals = counts.agg(F.count("*").alias("_rows"),
                        *[expr.alias(n) for n, (_, expr) in zip(names, checks)])
    distinct = counts.distinct().agg(F.count("*").alias("_distinct"))
    wide = totals.withColumn("c_rep", F.col("_rows") - distinct.scalar())
    labels = [label for label, _ in checks] + ["repeated_rows"]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(label).alias("check"), F.col(n).cast("long").alias("violations"))
        for label, n in zip(labels, names + ["c_rep"])]))
    return (wide.select(stacked.alias("_c"), "_rows")
            .select("_c.check", "_c.violations",
                    F.when(F.col("_rows") > 0, F.col("_c.violations") / F.col("_rows"))
                    .otherwise(F.lit(0.0)).alias("share")))


def burden_summary(panel: DataFrame) -> DataFrame:
    """Totals per disease with case fatality in percent (half-even, 1 place)."""
    agg = panel.groupBy("disease").agg(
        sum0("suspected").alias("suspected"), sum0("confirmed").alias("confirmed"),
        sum0("deaths").alias("deaths"))
    return agg.select("disease", "suspected", "confirmed", "deaths",
                      cfr("deaths", "confirmed", places=1, scale=100).alias("cfr_pct"))


def seasonality_profile(panel: DataFrame) -> DataFrame:
    """Mean confirmed per ISO week number, relative to the disease's peak week.

    The peak is a max over the per-week means (at most 53 rows per disease),
    joined back rather than windowed over the raw rows.
    """
    weekly = panel.groupBy("disease", "week").agg(
        F.avg("confirmed").alias("mean_confirmed"))
    peak = weekly.groupBy("disease").agg(F.max("mean_confirmed").alias("_peak"))
    return weekly.join(peak, "disease").select(
        "disease", F.col("week").cast("int"), "mean_confirmed",
        F.when(F.col("_peak") != 0, F.col("mean_confirmed") / F.col("_peak")).alias("relative"))


def top_states(panel: DataFrame, k: int = 10) -> DataFrame:
    """States by total confirmed per disease, descending, ties by state; ranks 1..k.

    The window runs over the per-(disease, state) totals, not the raw rows,
    and Spark plans it with a per-partition group limit.
    """
    totals = panel.groupBy("disease", "state").agg(sum0("confirmed").alias("total_confirmed"))
    w = Window.partitionBy("disease").orderBy(F.desc("total_confirmed"), F.asc("state"))
    return (totals.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("disease", "rank", "state", "total_confirmed"))


def situation_report(panel: DataFrame) -> DataFrame:
    """National weekly report per disease: this week, the year so far and the year before.

    ``previous_week`` is the calendar week before and ``ytd_last_year`` the year
    before up to the same week number; both are null where the panel has no rows.
    """
    by_state = panel.groupBy("disease", "year", "week", "state").agg(
        F.sum("confirmed").alias("confirmed"), F.sum("deaths").alias("deaths"), F.min("date").alias("date"))
    weeks = by_state.groupBy("disease", "year", "week").agg(
        F.sum("confirmed").alias("confirmed"), F.sum("deaths").alias("deaths"),
        F.count_if(F.col("confirmed") > 0).alias("states_affected"), F.min("date").alias("date"))
    so_far = Window.partitionBy("disease", "year").orderBy("week")
    in_order = Window.partitionBy("disease").orderBy("date")
    # Rows of the year before up to this week number: 100 numbers a year, of which 53 are used.
    year_before = Window.partitionBy("disease").orderBy(F.col("year") * 100 + F.col("week"))
    report = weeks.select(
        "*", F.sum("confirmed").over(so_far).alias("ytd_confirmed"), F.sum("deaths").over(so_far).alias("ytd_deaths"),
        F.when(F.lag("date").over(in_order) == F.date_sub("date", 7), F.lag("confirmed").over(in_order)).alias("previous_week"),
        F.collect_list(F.struct("year", "week", "confirmed")).over(year_before.rangeBetween(-153, -100)).alias("_before"))
    same_weeks = F.filter("_before", lambda r: (r["year"] == F.col("year") - 1) & (r["week"] <= F.col("week")))
    total = F.aggregate(same_weeks, F.lit(0).cast("long"), lambda n, r: n + r["confirmed"])
    return report.select(
        "disease", "year", "week", "confirmed", "deaths", "states_affected", "ytd_confirmed", "ytd_deaths",
        cfr("ytd_deaths", "ytd_confirmed").alias("ytd_cfr"), "previous_week",
        F.when(F.size(same_weeks) > 0, total).alias("ytd_last_year"))
