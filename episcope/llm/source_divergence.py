"""How far the sources of a language differ in the terms they use, with the terms that set each source apart.

Sources and kept terms span a count matrix, of which most cells are zero. Its columns are dealt into blocks, and each
block is laid out as a K-squared quadtree: a quadrant without counts is a leaf, others are split in four. Two groups of
sources are compared in one traversal of both trees. Where both quadrants are empty, every column costs the same, so the
quadrant is priced by its width; only where one holds counts are cells looked at. Blocks add up to the divergence.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episcope.llm.storage import saved
from episcope.llm.text import slices

#: Bytes of terms are letters and all beyond ASCII; A-Z are lower-cased, and other bytes separate terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Probabilities are whole numbers of this unit.
UNIT = 1_000_000_000
#: Rows of sources in a task, and rows and columns of a quadrant that is not split further.
STRIP, LEAF_ROWS, LEAF_COLUMNS = 512, 8, 256


def term_counts(docs: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Occurrences `n` and documents `docs` of each term in each group of lang and source; tasks add up before they send."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: (Counter(), Counter()))

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (terms, texts) in counts.items():
                columns = [[lang] * len(terms), [source] * len(terms), list(terms), list(terms.values()), [texts[t] for t in terms]]
                arrays = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()), strict=True)]
                arrays[2] = arrays[2].cast(pa.string())
                yield pa.RecordBatch.from_arrays(arrays, ["lang", "source", "term", "n", "docs"])

        for batch in slices(batches, "text"):
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text")), strict=True):
                terms, texts = counts[lang, source]
                found = text.encode().translate(TERM_BYTES).split()
                terms.update(found)
                texts.update(set(found))
            if sum(len(t) for t, _ in counts.values()) > most:
                yield from rows()
                counts.clear()
        yield from rows()

    found = docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column) -> Column:
    """1 + floor(UNIT * (count + 1) / total), exact beyond 64 bits; 1 where the total is 0."""
    wide = (count + 1).cast("decimal(19, 0)") * F.lit(UNIT).cast("decimal(10, 0)")
    return 1 + F.coalesce(F.call_function("div", wide, F.nullif(total, F.lit(0)).cast("decimal(19, 0)")), F.lit(0))


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class Quadtree:
    """Rows of counted cells over `width` columns; other cells have the row's value `rest`."""

    def __init__(self, rest: np.ndarray, row: np.ndarray, column: np.ndarray, value: np.ndarray, width: int) -> None:
        self.rest = rest
        self.cells = np.repeat(rest[:, None], width, 1)
        self.cells[row, column] = value
        self.counted = np.zeros((len(rest) + 1, width + 1), np.int64)
        np.add.at(self.counted, (row + 1, column + 1), 1)
        self.counted = self.counted.cumsum(0).cumsum(1)

    def empty(self, rows: tuple[int, int], columns: tuple[int, int]) -> bool:
        """Whether a quadrant holds no count."""
        (a, b), (c, d), n = rows, columns, self.counted
        return n[b, d] - n[a, d] - n[b, c] + n[a, c] == 0


def halves(span: tuple[int, int], least: int) -> list[tuple[int, int]]:
    start, end = span
    middle = (start + end) // 2
    return [span] if end - start <= least else [(start, middle), (middle, end)]


def divergences(one: Quadtree, two: Quadtree) -> np.ndarray:
    """Distances of each row of `one` from each row of `two`, added up over the columns."""
    out = np.zeros((len(one.rest), len(two.rest)), np.int64)
    width = one.cells.shape[1]
    open_ = [((0, len(one.rest)), (0, len(two.rest)), (0, width))] if width else []
    while open_:
        a, b, columns = open_.pop()
        at = slice(*a), slice(*b)
        if one.empty(a, columns) and two.empty(b, columns):
            out[at] += (columns[1] - columns[0]) * distance(one.rest[at[0], None], two.rest[None, at[1]])
            continue
        parts = [(x, y, z) for x in halves(a, LEAF_ROWS) for y in halves(b, LEAF_ROWS) for z in halves(columns, LEAF_COLUMNS)]
        if len(parts) > 1:
            open_ += parts
        else:
            own = slice(*columns)
            out[at] += distance(one.cells[at[0], None, own], two.cells[None, at[1], own]).sum(2)
    return out


def compare_block(key: tuple, table: pa.Table) -> pa.Table:
    """The part of one block of terms in the divergences between two strips of sources."""
    lang, _, one, two = (k.as_py() for k in key)
    row, value = (table[c].to_numpy() for c in ("row", "p"))
    terms = table["term"].combine_chunks().dictionary_encode()
    cell = terms.is_valid().to_numpy(zero_copy_only=False)
    columns = table["columns"].to_numpy().max()
    column = terms.indices.fill_null(0).to_numpy()
    # Terms of many sources first, then those of the same source together, which leaves large quadrants empty.
    known = len(terms.dictionary)
    first = np.full(known, STRIP)
    np.minimum.at(first, column[cell], row[cell] % STRIP)
    place = np.empty(known, int)
    place[np.lexsort((first, -np.bincount(column[cell], minlength=known)))] = np.arange(known)

    def tree(strip: int) -> Quadtree:
        own = row // STRIP == strip
        rest = np.ones(row[own].max() % STRIP + 1, np.int64)
        rest[row[own & ~cell] % STRIP] = value[own & ~cell]
        chosen = own & cell
        return Quadtree(rest, row[chosen] % STRIP, place[column[chosen]], value[chosen], known)

    a, b = tree(one), tree(two)
    # Terms that neither strip has are one more empty quadrant.
    total = divergences(a, b) + (columns - known) * distance(a.rest[:, None], b.rest[None])
    i, j = np.indices(total.shape).reshape(2, -1)
    i, j = i + one * STRIP, j + two * STRIP
    other = i != j
    arrays = [pa.array([lang] * int(other.sum()), pa.string()), pa.array(i[other], pa.int32()), pa.array(j[other], pa.int32()), pa.array(total.ravel()[other])]
    return pa.table(arrays, names=["lang", "row", "other", "value"])


def source_divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200, block_terms: int = 16_384) -> DataFrame:
    """Divergence of every source from every other of its language, and the terms that mark it: lang, source, part, item, value, rank.

    Terms are runs of letters that `least_docs` documents of the language have. A group's p of a term is its smoothed
    share among them, in units of 1e-9; the divergence at a term is (p - q)^2 / q, rounded down. In part `pair`, item is
    the other source and value the sum over all terms. In part `term`, item is one of the `top_terms` terms that a group
    uses more than its language does. Ranks go by value, descending, and item. Null texts, languages and sources are
    empty strings; repeated rows count each; texts of any length are counted whole. A language without kept terms has
    pairs with the value 0. No documents give no rows.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = saved(term_counts(texts), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).filter(F.col("docs") >= least_docs)
    cells = saved(counts.drop("docs").join(kept.drop("docs"), ["lang", "term"]), "kept-terms")
    terms = cells.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    langs = saved(langs.withColumn("blocks", F.expr(f"terms div {block_terms} + 1")), "languages")
    by_source = Window.partitionBy("lang").orderBy("source")
    groups = saved(
        texts.select("lang", "source")
        .distinct()
        .join(cells.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .fillna({"total": 0, "terms": 0, "lang_total": 0, "blocks": 1})
        .withColumn("row", F.row_number().over(by_source) - 1)
        .withColumn("strips", F.expr(f"(max(row) over (partition by lang)) div {STRIP} + 1")),
        "sources",
    )
    priced = cells.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total") + F.col("terms")))

    marked = priced.withColumn("q", share(F.col("lang_n"), F.col("lang_total") + F.col("terms"))).filter("p > q")
    marked = marked.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))

    block = F.pmod(F.xxhash64("term"), F.col("blocks"))
    widths = terms.join(langs.select("lang", "blocks"), "lang").groupBy("lang", block.alias("block")).agg(F.count("*").alias("columns"))
    strip = F.expr(f"row div {STRIP}")
    others = F.sequence(F.lit(0).cast("long"), F.col("strips") - 1)
    tasks = F.array_distinct(
        F.concat(
            F.transform(others, lambda s: F.struct(strip.alias("one"), s.alias("two"))),
            F.transform(others, lambda s: F.struct(s.alias("one"), strip.alias("two"))),
        )
    )
    empty = groups.join(widths, "lang", "left").select(
        "lang", F.coalesce("block", F.lit(0)).alias("block"), F.explode(tasks).alias("task"), "row", F.lit(None).cast("string").alias("term"),
        share(F.lit(0), F.col("total") + F.col("terms")).alias("p"), F.coalesce("columns", F.lit(0)).alias("columns"),
    )
    counted = priced.select("lang", block.alias("block"), F.explode(tasks).alias("task"), "row", "term", "p", F.lit(0).cast("long").alias("columns"))
    matrix = empty.unionByName(counted).select("lang", "block", "task.one", "task.two", "row", "term", "p", "columns")
    sums = matrix.groupBy("lang", "block", "one", "two").applyInArrow(compare_block, "lang string, row int, other int, value long")
    sums = sums.groupBy("lang", "row", "other").agg(F.sum("value").alias("value"))
    pairs = (
        sums.join(groups.select("lang", "row", "source"), ["lang", "row"])
        .join(groups.select("lang", F.col("row").alias("other"), F.col("source").alias("item")), ["lang", "other"])
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item")))
    return pairs.withColumn("rank", rank).unionByName(marked.withColumn("rank", rank).filter(F.col("rank") <= top_terms))
