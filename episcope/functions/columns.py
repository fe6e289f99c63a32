"""Reusable Column expressions: rounding, ISO weeks, lenient parsing, flags.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_of", "ratio_half_even", "cfr", "iso_year", "iso_week", "iso_monday",
    "strict_iso_date", "lenient_int", "yes_flag", "strip", "cyclical",
    "round_half_even", "severity_rank", "severity_of_rank", "sum0",
]


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_even(num: Column | str, den: Column | str, places: int,
                    scale: int = 1) -> Column:
    """``scale * num / den`` rounded half-to-even to ``places`` decimals, exactly.

    Works on integer counts with integer arithmetic, so a tie such as
    1/32 -> 0.03125 -> 0.0312 is decided on the exact ratio rather than on
    its binary approximation.  Null when ``den`` is 0 or either side is null.
    """
    n, d = col_of(num).cast("long"), col_of(den).cast("long")
    sign = F.signum(n) * F.signum(d)
    a = F.abs(n) * F.lit(scale * 10 ** places)
    b = F.when(d == 0, F.lit(1)).otherwise(F.abs(d))
    r = a % b
    q = ((a - r) / b).cast("long")
    up = (r * 2 > b) | ((r * 2 == b) & (q % 2 == 1))
    rounded = q + F.when(up, 1).otherwise(0)
    return F.when(d != 0, sign * rounded / F.lit(float(10 ** places)))


def cfr(deaths: Column | str = "deaths", confirmed: Column | str = "confirmed",
        places: int = 4, scale: int = 1) -> Column:
    """Case fatality ratio of counts, half-even rounded; 0.0 when nothing is confirmed."""
    return F.coalesce(ratio_half_even(deaths, confirmed, places, scale), F.lit(0.0))


def round_half_even(c: Column | str, places: int) -> Column:
    """Banker's rounding of a double (``bround``)."""
    return F.bround(col_of(c), places)


def iso_year(d: Column | str) -> Column:
    """ISO-8601 week-numbering year of a date (2019-12-30 -> 2020)."""
    return F.extract(F.lit("YEAROFWEEK"), col_of(d)).cast("int")


def iso_week(d: Column | str) -> Column:
    """ISO-8601 week number (1-53) of a date."""
    return F.weekofyear(col_of(d)).cast("int")


def iso_monday(year: Column | str, week: Column | str) -> Column:
    """Monday of ISO week ``week`` of ISO year ``year``."""
    jan4 = F.make_date(col_of(year).cast("int"), F.lit(1), F.lit(4))
    return F.date_add(jan4, (col_of(week).cast("int") - 1) * 7 - F.weekday(jan4))


def strict_iso_date(text: Column | str) -> Column:
    """Date from ``yyyy-mm-dd`` text; null for any other shape or an impossible day."""
    t = col_of(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


# The white space characters of a regular expression's \s class.
WHITESPACE = " \t\n\x0b\f\r"


def strip(c: Column | str) -> Column:
    """Remove outer white space of any kind (``trim`` only removes spaces)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def lenient_int(text: Column | str) -> Column:
    """Integer from text such as ``' 2019'`` or ``'2020.0'``; null if not a finite number.

    Numbers beyond the range of an integer become its nearest bound.
    """
    v = strip(text).try_cast("double")
    bounded = F.greatest(F.least(v, F.lit(2**31 - 1)), F.lit(-(2**31)))
    return F.when(~F.isnan(v) & (F.abs(v) < float("inf")), F.floor(bounded)).cast("int")


def yes_flag(c: Column | str) -> Column:
    """1 when the value, stripped and upper-cased, is ``YES``; else 0 (null too)."""
    # Stripping is slow, and three bytes hold no more than the word.
    word = F.when(F.octet_length(c) > 3, strip(c)).otherwise(col_of(c))
    return F.when(F.upper(word) == "YES", 1).otherwise(0)


def cyclical(x: Column | str, period: float) -> tuple[Column, Column]:
    """``sin`` and ``cos`` of ``2*pi*x/period``."""
    angle = col_of(x).cast("double") * F.lit(2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)


_SEVERITY_ORDER = {"NORMAL": 0, "MEDIUM": 1, "HIGH": 2}


def severity_rank(c: Column | str) -> Column:
    """HIGH > MEDIUM > NORMAL as 2, 1, 0 (null for anything else)."""
    s = col_of(c)
    return (F.when(s == "HIGH", 2).when(s == "MEDIUM", 1).when(s == "NORMAL", 0))


def severity_of_rank(c: Column | str) -> Column:
    r = col_of(c)
    return F.when(r == 2, "HIGH").when(r == 1, "MEDIUM").otherwise("NORMAL")


def sum0(c: Column | str) -> Column:
    """Sum that skips nulls and gives 0 when every value is null."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0)).cast("long")
