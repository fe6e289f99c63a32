"""Secret scan: strong patterns on their own, weak ones only as parts of one credential.

Assignments to secret names, access key ids and long hexadecimal strings are reported wherever they stand. A
credential is often spread over several parts, each of which is harmless on its own: an identifier, a secret that
looks like any long token, and the endpoint that both belong to. Weak parts are therefore joined by position with
their complements, and are reported only if these lie within one scope of the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Strong kinds in the order in which spans of one start are listed: pattern, its group with the secret, least length.
STRONG = {"assign": (ASSIGN, 1, 6), "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]{24,}", 0, 24)}
IDENTIFIER = (
    r"""(?:ASIA|AIDA|AROA)[A-Z0-9]{16,}|(?i:client_?id|user_?name|account_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{4,}"""
)
#: A long token with a lower-case letter, a capital and a digit.
TOKEN = r"""(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{32,}={0,2}"""
ENDPOINT = r"""(?i:https?|ftp|postgres|mysql|mongodb|redis|amqp)://[^\s"'<>]{4,}|\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}:[0-9]{2,5}\b"""
#: Kinds by the part of a credential that they can be.
PARTS = {"identifier": ["access", "identifier"], "secret": ["assign", "hex", "token"]}
ORDER = ["assign", "access", "hex", "identifier", "token", "endpoint"]
#: Parts into which the copies of one text are dealt.
SALTS = 64
#: Characters in a cell of the interval join.
CELL = 512
#: A scope at which spans that only touch are apart.
OVERLAP = -1
SPAN = "struct<start:int,rank:int,end:int>"


def spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Spans (start, rank of the kind, end) of a pattern's matches, counted in characters.

    The texts between the matches and the matches themselves alternate, so their lengths add up to positions.
    """
    between = F.split(text, pattern, -1)
    found = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"),
        between.alias("before"),
    )
    rank = F.lit(ORDER.index(kind))

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["before"])
        end = start + F.length(match["whole"])
        span = F.struct(start.alias("start"), rank.alias("rank"), end.alias("end"))
        kept = F.when(F.length(match["part"]) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(F.coalesce(end, start).alias("at"), kept.alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(found, none, add, lambda state: state["spans"])).otherwise(
        F.array().cast(f"array<{SPAN}>")
    )


def near(parts: DataFrame, others: DataFrame, scope: int, how: str = "left_semi") -> DataFrame:
    """The parts with one of `others` within `scope` characters in the same text; without, for how='left_anti'.

    An interval join: positions fall into cells of one width, and a span is in every cell from its start to its end,
    widened by the scope on one side of the join. At a scope of OVERLAP, spans meet only if they share a character.
    """
    cell = lambda position: F.floor(position / CELL).cast("long")
    cells = lambda margin: F.explode(F.sequence(cell(F.col("start") - margin), cell(F.col("end") + margin))).alias("cell")
    around = others.select("key", "start", "end", cells(max(scope, 0))).alias("o")
    own = parts.select("*", cells(0)).alias("p")
    meets = (F.col("o.start") <= F.col("p.end") + scope) & (F.col("o.end") >= F.col("p.start") - scope)
    same = (F.col("o.key") == F.col("p.key")) & (F.col("o.cell") == F.col("p.cell"))
    met = own.join(around, same & meets, "left_semi").select(*parts.columns).distinct()
    return met if how == "left_semi" else parts.join(met, parts.columns, how)


def listed(found: Column) -> Column:
    """Spans as kind:start:end by start and kind, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in ORDER])
    return F.array_join(F.transform(F.sort_array(found), lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def credentials(docs: DataFrame, scope: int = 300) -> DataFrame:
    """Secrets in every text: doc_id, n_assign, n_access, n_hex, base_spans, linked_spans.

    Spans are structs of start, rank of the kind in ORDER, and end (exclusive), in characters. base_spans holds the
    strong kinds, linked_spans the weak parts that have their complements within `scope` characters: an identifier
    needs a secret, a token an identifier, an endpoint both. A null text counts as empty and has no spans. Repeated
    rows are reported each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", text.alias("text"), F.md5(text).alias("key")).withColumns(
        {k: spans(F.col("text"), k, *v) for k, v in STRONG.items()} | {"identifier": spans(F.col("text"), "identifier", IDENTIFIER)}
    )
    # Copies of one text share a key; a salt deals them over many tasks.
    linked = linked_parts(found, scope).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    base = F.concat(*STRONG)
    return found.select(
        "doc_id", "key", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"),
        *[F.size(k).cast("long").alias(f"n_{k}") for k in STRONG], F.sort_array(base).alias("base_spans"),
    ).join(linked, ["key", "salt"], "left").select(
        "doc_id", *[f"n_{k}" for k in STRONG], "base_spans", F.coalesce("linked_spans", F.array().cast(f"array<{SPAN}>")).alias("linked_spans")
    )


def linked_parts(found: DataFrame, scope: int) -> DataFrame:
    """The weak parts that are reported, by text: key, linked_spans."""
    weak = {"token": TOKEN, "endpoint": ENDPOINT}
    texts = (
        found.filter(F.size(F.concat("access", "identifier")) > 0)
        .dropDuplicates(["key"])
        .withColumns({k: spans(F.col("text"), k, p) for k, p in weak.items()})
        .select("key", F.explode(F.concat(*ORDER)).alias("span"))
        .select("key", "span.*")
    )
    of = lambda kinds: texts.filter(F.col("rank").isin([ORDER.index(k) for k in kinds]))
    strong = of(STRONG)
    # A weak match over a strong one is the same string again.
    identifiers = near(near(of(["identifier"]), of(PARTS["secret"]), scope), strong, OVERLAP, "left_anti")
    tokens = near(near(of(["token"]), of(PARTS["identifier"]), scope), strong, OVERLAP, "left_anti")
    endpoints = near(near(of(["endpoint"]), of(PARTS["identifier"]), scope), of(PARTS["secret"]), scope)
    return (
        identifiers.unionByName(tokens)
        .unionByName(endpoints)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "rank", "end"))).alias("linked_spans"))
    )
