"""Line-first quality rules: bad lines go first, then the documents that lost too much of their text.

A line is removed when it
* does not end like a sentence (full stop, question or exclamation mark, colon, ellipsis, closing quote or bracket),
* is navigation: short entries between bars, bullets or arrows,
* is decorated: many of its words carry symbols, or it shouts in capitals,
* is boilerplate: licence, copyright, cookie or subscription notices.
A document is rejected when it fails the base rules (too short, or mostly repeated phrases), or when its removed
lines held more than a given share of its words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episcope.llm.text import words_of

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Last characters of a finished sentence, with closing quotes and brackets.
SENTENCE_END = r"""[.!?:;…。！？]["'”’»)\]]*$"""
BARS = "|•·»›>"
CAPITALS = r"\p{Lu}"
#: Notices are short lines; a longer one is prose that mentions such words.
NOTICE_LENGTH = 200
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|licen[sc]ed under|released under the|copyright|©|terms of (?:use|service)|privacy policy"
    r"|cookies?|sign up|log ?in|subscribe|enable javascript|lorem ipsum)\b"
)
WINDOW = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, also where `body` uses it for each element of an array."""
    return F.transform(F.array(value), body)[0]


def occurrences(text: Column, characters: str) -> Column:
    """How many characters of a regular expression's character class a text holds."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def repeated_words(words: Column) -> Column:
    """Number of words within windows of eight words that occur twice or more in the same text."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeats(ordered: Column) -> Column:
        twins = F.filter(
            ordered,
            lambda w, i: F.coalesce(w["hash"] == F.get(ordered, i - 1)["hash"], F.lit(False))
            | F.coalesce(w["hash"] == F.get(ordered, i + 1)["hash"], F.lit(False)),
        )
        return let(F.sort_array(F.transform(twins, lambda w: w["start"])), covered)

    def of_windows(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(ordered, repeats)).otherwise(F.lit(0).cast("long"))

    def joined(hashes: Column, step: int) -> Column:
        """Hashes of windows of twice the size, from those that start `step` words apart."""
        length = F.size(hashes) - step
        return F.zip_with(F.slice(hashes, 1, length), F.slice(hashes, step + 1, length), lambda a, b: F.xxhash64(a, b))

    def of_words(hashed: Column) -> Column:
        return let(joined(hashed, 1), lambda two: let(joined(two, 2), lambda four: let(joined(four, 4), of_windows)))

    return F.when(F.size(words) > WINDOW, let(F.transform(words, lambda w: F.xxhash64(w)), of_words)).otherwise(
        F.lit(0).cast("long")
    )


def judged(line: Column) -> Column:
    """A line's number of words and whether it stays; `line` has no white space at its ends."""
    words = F.size(F.split(line, " "))

    def verdict(marks: Column) -> Column:
        bars = occurrences(marks, BARS)
        bad = (
            ~F.right(line, F.lit(4)).rlike(SENTENCE_END)
            | (bars >= 3) & (bars * 5 > words)
            | (F.length(marks) * 4 > words)
            | (F.length(line) >= 20) & (occurrences(line, CAPITALS) * 5 > F.length(line) * 2)
            | (F.length(line) <= NOTICE_LENGTH) & line.rlike(BOILERPLATE)
        )
        return F.struct(words.alias("words"), (~bad).alias("stays"))

    return let(F.regexp_replace(line, f"[^{SYMBOLS}{BARS}]+", ""), verdict)


def quality_rules(
    docs: DataFrame, min_words: int = 20, max_repeated_percent: int = 30, max_removed: float = 0.4
) -> DataFrame:
    """Adds the measures, the cleaned text and the verdict to every document; other columns stay as they are.

    New columns: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, removed_share, clean_text
    and kept. Input columns of these names are replaced. A null text counts as empty, has no words and is rejected.
    Repeated rows are judged each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = words_of(F.col("text"))
    lines = F.filter(F.transform(F.split(text, "\n"), lambda s: F.struct(s.alias("raw"), F.btrim(s, F.lit(SPACES)).alias("line"))), lambda s: s["line"] != "")
    judged_lines = F.transform(lines, lambda s: F.struct(s["raw"].alias("raw"), judged(s["line"]).alias("of")))
    total = F.aggregate("lines", F.lit(0), lambda n, s: n + s["of"]["words"])
    lost = F.aggregate("lines", F.lit(0), lambda n, s: n + F.when(s["of"]["stays"], 0).otherwise(s["of"]["words"]))

    def counted(words: Column) -> Column:
        characters = F.length(F.array_join(words, "")).cast("long")
        return F.struct(F.size(words).cast("long").alias("n"), characters.alias("characters"), repeated_words(words).alias("repeated"))

    measures = F.struct(
        let(words, counted).alias("counts"),
        judged_lines.alias("lines"),
        occurrences(text, SYMBOLS).cast("long").alias("n_symbols"),
        let(F.transform(lines, lambda s: s["raw"]), lambda s: F.size(s) - F.size(F.array_distinct(s))).cast("long").alias("n_dup_lines"),
    )
    # A filter by what follows from the measures stays above the inlining, so that they are taken once and not twice.
    measured = docs.select(F.struct(*docs.columns).alias("row"), measures.alias("measures")).select("row", F.inline(F.array("measures")))
    n_words, repeated = F.col("counts.n"), F.col("counts.repeated")
    failed = (n_words < min_words) | (100 * repeated > max_repeated_percent * n_words)
    share = F.coalesce(F.try_divide(lost, total), F.lit(0.0))
    added = {
        "n_words": n_words,
        "word_chars": F.col("counts.characters"),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.col("n_dup_lines"),
        "n_repeat_words": repeated,
        "base_failed": failed,
        "removed_share": share,
        "clean_text": F.array_join(F.transform(F.filter("lines", lambda s: s["of"]["stays"]), lambda s: s["raw"]), "\n"),
        "kept": ~failed & (share <= max_removed),
    }
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in added]
    return measured.select(*others, *[value.alias(name) for name, value in added.items()])
