"""Removes passages of several lines that stand in more than one place of a corpus; the first copy stays.

Every text is cut into chunks of lines where a rolling hash over two neighbouring lines meets a condition. The cuts
depend on the lines around them alone, so a passage is cut alike wherever it stands, whatever was inserted before
it. Chunks whose hash occurs in two places are compared byte by byte and removed. A passage seldom begins at a cut,
so its ends share a chunk with other text: there the two-line windows of the rolling hash are matched in the same
way. Where two lines have too few words, as in lists and verse, a window grows line by line until it has enough: forwards
from its first line, and backwards from its last, so that it reaches both ends of a passage. A single line is removed only if it is as long as a passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episcope.llm.quality_rules import let
from episcope.llm.storage import saved


def runs(lines: Column, cut_every: int, min_words: int, passage_words: int) -> Column:
    """Runs of lines that may repeat: structs of their first and last line and a hash of their lines."""
    run = lambda first, last, digest: F.struct(first.alias("first"), last.alias("last"), digest.alias("hash"))
    written = F.filter(
        F.transform(
            lines,
            lambda line, i: F.struct(i.alias("at"), F.xxhash64(line).alias("hash"), F.size(F.split(F.btrim(line), " ")).alias("words"), (F.btrim(line) != "").alias("written")),
        ),
        lambda s: s["written"],
    )

    def grown(rows: Column, window: Column, backwards: bool) -> Column:
        """The least run of `min_words` that begins with the first line of a window, or ends with its second; or null."""
        known = F.slice(rows, F.greatest(window + 3 - min_words, F.lit(1)), F.least(window + 2, F.lit(min_words))) if backwards else F.slice(rows, window + 1, min_words)
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines"))
        more = lambda n, s: F.when(n["words"] >= min_words, n).otherwise(F.struct((n["words"] + s["words"]).alias("words"), (n["lines"] + 1).alias("lines")))

        def of_reach(reach: Column) -> Column:
            first = window + 3 - reach["lines"] if backwards else window + 1
            span = lambda c: run(c[0]["at"], F.element_at(c, -1)["at"], F.xxhash64(F.transform(c, lambda s: s["hash"])))
            return F.when((reach["words"] >= min_words) & (reach["lines"] > 1), let(F.slice(rows, first, reach["lines"]), span))

        return let(F.aggregate(F.reverse(known) if backwards else known, start, more), of_reach)

    def of_written(rows: Column) -> Column:
        count = F.size(rows)
        pairs = F.zip_with(
            F.slice(rows, 1, F.greatest(count - 1, F.lit(0))),
            F.slice(rows, 2, F.greatest(count - 1, F.lit(0))),
            lambda a, b: F.struct((a["words"] + b["words"]).alias("words"), run(a["at"], b["at"], F.xxhash64(a["hash"], b["hash"])).alias("run")),
        )

        def of_pairs(windows: Column) -> Column:
            cuts = F.filter(
                F.transform(windows, lambda w, i: F.when(F.pmod(w["run"]["hash"], F.lit(cut_every)) == 0, i + 1)), lambda i: i.isNotNull()
            )
            edges = F.concat(F.array(F.lit(0)), cuts, F.array(count))

            def of_edges(at: Column) -> Column:
                spans = F.zip_with(F.slice(at, 1, F.size(at) - 1), F.slice(at, 2, F.size(at) - 1), lambda a, b: F.slice(rows, a + 1, b - a))
                long = F.filter(spans, lambda c: (F.size(c) > 2) & (F.aggregate(c, F.lit(0), lambda n, s: n + s["words"]) >= min_words))
                return F.transform(long, lambda c: run(c[0]["at"], F.element_at(c, -1)["at"], F.xxhash64(F.transform(c, lambda s: s["hash"]))))

            short = F.filter(F.transform(windows, lambda w, i: F.when(w["words"] < min_words, i)), lambda i: i.isNotNull())
            longer = F.flatten(F.transform(short, lambda i: F.array(grown(rows, i, False), grown(rows, i, True))))
            return F.concat(
                let(edges, of_edges),
                F.array_distinct(F.filter(longer, lambda r: r.isNotNull())),
                F.transform(F.filter(windows, lambda w: w["words"] >= min_words), lambda w: w["run"]),
                F.transform(F.filter(rows, lambda s: s["words"] >= passage_words), lambda s: run(s["at"], s["at"], s["hash"])),
            )

        return let(pairs, of_pairs)

    return let(written, of_written)


def line_dedup(docs: DataFrame, cut_every: int = 4, min_words: int = 12, passage_words: int = 40) -> DataFrame:
    """The documents without the passages that an earlier document, or an earlier place of the same one, holds too.

    A passage has two lines or more and `min_words` words, or one line of `passage_words`. Documents are ordered by
    doc_id (null first). `text` holds the lines that stay, n_lines and removed_lines count them; other columns stay,
    but for input columns of the latter names, which are replaced. No document is dropped: a full copy of an earlier
    one is left with an empty text. Rows that agree in doc_id and text are one document and keep the same lines. A
    null text stays null, with no lines.
    """
    key = F.unhex(F.md5(F.concat_ws(":", F.col("doc_id").cast("string"), "text")))
    keyed = docs.select("doc_id", "text", key.alias("key"), F.struct(*docs.columns).alias("row"))
    lines = F.split("text", "\n", -1)
    found = saved(
        keyed.filter("text is not null").select("key", F.explode(runs(lines, cut_every, min_words, passage_words)).alias("run")).select("key", "run.*"), "runs"
    )
    # Only runs whose hash occurs twice are looked up in the texts.
    twice = found.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash")
    suspects = found.join(twice, "hash").groupBy("key").agg(F.collect_set(F.struct("first", "last", "hash")).alias("runs"))
    content = lambda all_lines, run: F.array_join(F.slice(all_lines, run["first"] + 1, run["last"] - run["first"] + 1), "\n")
    read = let(lines, lambda all_lines: F.transform("runs", lambda run: F.struct(run.alias("run"), content(all_lines, run).alias("bytes"))))
    copies = saved(
        keyed.join(suspects, "key")
        .select("doc_id", "key", F.explode(read).alias("copy"))
        .select("key", "copy.run.*", "copy.bytes", F.md5("copy.bytes").alias("digest"), F.struct("doc_id", "key", "copy.run.first").alias("place")),
        "copies",
    )
    originals = copies.groupBy("hash", "bytes").agg(F.min("place").alias("original"), F.count("*").alias("n")).filter("n > 1")
    repeated = copies.drop("bytes").join(originals.select("hash", F.md5("bytes").alias("digest"), "original"), ["hash", "digest"])
    repeated = repeated.filter(~F.col("place").eqNullSafe(F.col("original")))
    removed = repeated.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last")))).alias("removed"))
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
    kept = let(lines, lambda all_lines: F.array_join(F.transform(stay, lambda i: F.get(all_lines, i)), "\n"))
    changed = {
        "text": F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept),
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long"),
        "removed_lines": F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long"),
    }
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in changed]
    return keyed.join(removed, "key", "left").select(*others, *[value.alias(name) for name, value in changed.items()])
