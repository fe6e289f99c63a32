"""Standardisation parameters and balanced class weights, fitted as aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def standardize_fit(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ("disease",),
                    fit_where: Column | None = None, log_target: str | None = "confirmed",
                    target_name: str = "target") -> DataFrame:
    """Mean and population std per (group, column) over the fitting rows; std 0 -> 1.

    With ``log_target`` the column ``target_name`` = ``log1p(log_target)`` is
    fitted too.  One aggregate pass, then unpivoted to (group, column) rows.
    """
    rows = df if fit_where is None else df.filter(fit_where)
    exprs = {c: F.col(c).cast("double") for c in cols}
    if log_target:
        exprs[target_name] = F.log1p(F.col(log_target).cast("double"))
    names = list(exprs)
    aggs = []
    for i, c in enumerate(names):
        aggs += [F.avg(exprs[c]).alias(f"m{i}"), F.stddev_pop(exprs[c]).alias(f"s{i}")]
    wide = rows.groupBy(*by).agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("mean"),
                 F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("std"))
        for i, c in enumerate(names)]))
    return wide.select(*by, stacked.alias("_p")).select(*by, "_p.column", "_p.mean", "_p.std")


def class_weights(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Balanced weights ``n / (2 * n_class)`` per class present."""
    counts = df.groupBy(*by, F.col(label).cast("int").alias("class")).agg(
        F.count("*").alias("n_class"))
    # The window runs over the class-count table: one row per group and class.
    joined = counts.withColumn("_n", F.sum("n_class").over(Window.partitionBy(*by)))
    return joined.select(*by, "class", F.col("n_class").cast("long"),
                         (F.col("_n") / (2.0 * F.col("n_class"))).alias("weight"))
