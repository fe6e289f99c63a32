"""Classes of documents whose multisets of five-word runs overlap by 0.8 or more.

Equal texts are one node from the start. The others meet in buckets of equal BagMinHash bands, and a bucket of more
than a few compares its texts with one text, its leader, instead of with each other. The leader is the text that
meets the most others in all buckets: of edited copies that is the one they were made from, which is closer to them
than they are to each other. Buckets that overlap share one leader. Texts that both match the leader are in one class and need no comparison. The
others are compared with all texts of the leader in one task, by what tells each from the leader: two texts differ in
the runs of words in which just one of them differs from the leader. This is exact, and short where texts are alike.

Only the texts of a leader that are too many for one task are first dealt into smaller buckets. Two of them that match
each other but not the leader share a run of words that the leader lacks, unless it is longer than they are and only
just misses. Those that share such a run form a bucket, with a leader of its own. Classes are the connected components
of the verified links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episcope.llm.bag_minhash import BASE, mixed, shingles, signatures
from episcope.llm.components import components, hubs
from episcope.llm.storage import new_folder, saved
from episcope.llm.text import map_texts

COMPONENTS, BAND, BANDS = 64, 4, 16
#: Buckets with fewer texts outside their largest class compare these with each other text, larger ones all with a leader.
SMALL = 32
#: So many of the elements that texts of a leader share most are put in order by how often they occur.
OFTEN = 1000
#: So many elements of the texts of one leader are looked up together in one task.
TOGETHER = 2_000_000
#: So many elements, counted again for each text that is looked up among them, are the work of one task.
LOOKED_UP = 5_000_000_000
MEMBER = "node long, meetings long, length int, root long, bucket long"
RESULT = "node long, leader long, led boolean, meetings long, length int, overlap double, beyond array<long>, lacking array<long>, spare int"


def fingerprint(text: Column) -> Column:
    """Identifies equal texts; null is an empty text."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def elements(text: str) -> np.ndarray:
    """The shingles of a text as sorted different numbers: each repeat of a shingle has its own."""
    found = np.sort(shingles(text))
    first = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, int)
    repeat = np.arange(len(found)) - np.repeat(first, np.diff(np.append(first, len(found))))
    return np.sort(mixed(found + repeat.astype(np.uint64) * BASE))


def compare(own: np.ndarray, leader: np.ndarray, shortest: int, similarity: float) -> tuple[float, np.ndarray, np.ndarray, int]:
    """Overlap of a text with its leader, its elements beyond the leader, those of the leader that it lacks, and `spare`.

    `spare` is how many of the elements beyond the leader a match may lack, and one.

    A match that the leader does not link is no shorter than the `shortest` text of the leader, which bounds from below
    how many elements beyond the leader both have.
    """
    beyond = np.setdiff1d(own, leader, assume_unique=True)
    shared = len(own) - len(beyond)
    union = len(leader) + len(beyond)
    partner = max(shortest, similarity * len(own))
    needed = max(math.ceil(similarity / (1 + similarity) * (len(own) + partner) - 1e-6) - shared, 1)
    return shared / union if union else 1.0, beyond, np.setdiff1d(leader, own, assume_unique=True), len(beyond) - needed + 1


def verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Compares the texts of `node` and `leader`: adds the node's length and what `compare` finds, the elements if `led`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, known = None, None
        for batch in batches:
            lengths, overlaps, beyond, lacking, spare = [], [], [], [], []
            for name, a, b, shortest, led in zip(*(batch[c].to_pylist() for c in ("leader", "text", "leader_text", "shortest", "led")), strict=True):
                if name != leader:  # the rows of a leader mostly follow each other
                    leader, known = name, elements(b)
                own = elements(a)
                found = compare(own, known, shortest, similarity)
                lengths.append(len(own))
                overlaps.append(found[0])
                beyond.append(found[1].view(np.int64) if led else [])
                lacking.append(found[2].view(np.int64) if led else [])
                spare.append(found[3])
            types = (pa.int32(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32())
            columns = [pa.array(c, t) for c, t in zip((lengths, overlaps, beyond, lacking, spare), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("node", "leader", "led", "meetings")), *columns], ["node", "leader", "led", "meetings", "length", "overlap", "beyond", "lacking", "spare"])

    leaders = texts.join(pairs.select(F.col("leader").alias("node")).distinct(), "node").select(F.col("node").alias("leader"), F.col("text").alias("leader_text"))
    both = texts.join(pairs, "node").join(leaders, "leader")
    return both.select("node", "leader", "led", "meetings", "shortest", "text", "leader_text").mapInArrow(run, RESULT)


def with_shared_leaders(members: DataFrame) -> DataFrame:
    """Gives overlapping buckets one leader: that which most texts of a bucket prefer, of the leaders of all their buckets.

    A text prefers the leader that meets the most others. Copies of one text meet it in some bucket, mostly, and thus all
    have it as their leader, also in the buckets that it is not in.
    """
    rank = F.struct("leader_order", "leader")
    preferred = members.groupBy("node").agg(F.min(rank).alias("preferred"))
    votes = members.join(preferred, "node").groupBy("bucket", "preferred").agg(F.count("*").alias("votes"))
    elected = votes.groupBy("bucket").agg(F.min(F.struct((-F.col("votes")).alias("order"), "preferred"))["preferred"]["leader"].alias("leader"))
    return members.drop("leader").join(elected, "bucket")


def to_compare(members: DataFrame, shared_leaders: bool = False) -> DataFrame:
    """Pairs of `node` and `leader` in buckets whose texts have more than one `root`; `led` if it is the leader of a large bucket.

    The texts outside the largest class of a bucket are compared with all others if they are few, as many of one class
    need no comparison with each other. Otherwise the bucket is large. Its leader is one of its texts, or with
    `shared_leaders` one of those that its texts meet in any large bucket.
    """
    first = F.struct((-F.col("meetings")).alias("order"), "length", "node")
    classes = members.groupBy("bucket", "root").agg(F.min(first).alias("first"), F.min("length").alias("shortest"), F.count("*").alias("size"))
    buckets = classes.groupBy("bucket").agg(
        F.min("first").alias("first"), F.min("shortest").alias("shortest"), F.sum("size").alias("size"), F.max(F.struct("size", "root")).alias("most")
    )
    buckets = buckets.filter("size > most.size").select(
        "bucket", F.col("first.node").alias("leader"), F.col("first.order").alias("leader_order"), "shortest", F.col("most.root").alias("main"), (F.col("size") - F.col("most.size") >= SMALL).alias("large"))
    members = saved(members.join(buckets, "bucket"), "meetings")
    crowd = members.filter("large")
    if shared_leaders:
        crowd = with_shared_leaders(crowd)
    large = crowd.filter("node != leader").select("node", "leader", "meetings", "shortest", F.lit(True).alias("led"))
    few = members.filter(~F.col("large")).drop("leader", "leader_order")
    others = few.select("bucket", *[F.col(c).alias(f"other_{c}") for c in ("node", "root", "meetings")])
    small = few.filter("root != main").join(others, "bucket").filter("root != other_root and (other_root = main or node > other_node)")
    small = small.select(
        F.greatest("node", "other_node").alias("node"),
        F.least("node", "other_node").alias("leader"),
        F.when(F.col("node") > F.col("other_node"), F.col("meetings")).otherwise(F.col("other_meetings")).alias("meetings"),
        "shortest",
        F.lit(False).alias("led"),
    )
    return large.union(small).groupBy("node", "leader").agg(F.max("led").alias("led"), F.first("meetings").alias("meetings"), F.min("shortest").alias("shortest"))


def meeting_places(texts: pa.Table) -> pa.Table:
    """Buckets of texts of one leader that hold the same of their `elements`; texts of one `root` alone have none.

    Neighbouring runs of words mostly have the same holders, which form one bucket.
    """
    held = texts["elements"].combine_chunks()
    text = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy(zero_copy_only=False))
    element = held.flatten().to_numpy(zero_copy_only=False).view(np.uint32).astype(np.uint64)
    held = np.unique((element << np.uint64(32)) | text.astype(np.uint64))
    element, text = held >> np.uint64(32), (held & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, element[1:] != element[:-1])) if len(held) else np.zeros(0, int)
    if len(first):
        root = texts["root"].to_numpy()[text]
        holders = np.add.reduceat(mixed(texts["node"].to_numpy().astype(np.uint64) + BASE)[text], first)
        apart = np.flatnonzero(np.minimum.reduceat(root, first) < np.maximum.reduceat(root, first))
        kept = np.zeros(len(first), bool)
        kept[apart[np.unique(holders[apart], return_index=True)[1]]] = True
        size = np.diff(np.append(first, len(held)))
        text = text[np.repeat(kept, size)]
        place = texts["leader"][0].as_py() % 2**64, texts["part"][0].as_py()
        bucket = np.repeat(mixed(holders[kept] + mixed(np.array([place[0]], np.uint64) + BASE) + np.uint64(place[1])), size[kept])
    else:
        bucket = np.zeros(0, np.uint64)
    members = texts.select(["node", "meetings", "length", "root"]).take(pa.array(text))
    return members.append_column("bucket", pa.array(bucket.view(np.int64)))


def around_leaders(results: DataFrame) -> DataFrame:
    """Buckets of the texts of a leader that share an element beyond it: every two that may match have one in common.

    Both lack no more than `spare` - 1 of their elements beyond the leader in common, so they meet in the first `spare`
    of each, in any order that is the same for all. What many texts of the leader have comes last, so that few meet
    there; one text in 16 tells well enough what that is, as the order changes no result. The elements of a leader with
    very many are looked up in several parts.
    """
    some = results.filter(F.pmod(F.xxhash64("node"), F.lit(16)) == 0).select("leader", F.explode("beyond").alias("element"))
    holders = some.groupBy("leader", "element").agg(F.count("*").alias("holders")).filter("holders > 1")
    place = F.row_number().over(Window.partitionBy("leader").orderBy(F.desc("holders"), "element"))
    often = holders.withColumn("place", place).filter(F.col("place") <= OFTEN).groupBy("leader").agg(F.sort_array(F.collect_list(F.struct("holders", "element")))["element"].alias("often"))
    ordered = F.sort_array(F.transform("beyond", lambda e: F.struct(F.coalesce(F.array_position("often", e), F.lit(0)).alias("place"), e.alias("element"))))
    first = F.slice(ordered, 1, F.greatest("spare", F.lit(0)))["element"]
    parts = results.groupBy("leader").agg(F.ceil(F.sum(F.size("beyond")) / TOGETHER).cast("int").alias("parts")).filter("parts > 0")
    texts = results.join(parts, "leader").join(often, "leader", "left").select("leader", "node", "meetings", "length", "root", "parts", first.alias("elements"))
    texts = texts.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    own = F.when(F.col("parts") == 1, F.col("elements")).otherwise(F.filter("elements", lambda e: F.pmod(e, F.col("parts")) == F.col("part")))
    texts = texts.select("leader", "part", "node", "meetings", "length", "root", own.alias("elements")).filter(F.size("elements") > 0)
    return texts.groupBy("leader", "part").applyInArrow(meeting_places, MEMBER)


def links_among(texts: pa.Table, similarity: float) -> pa.Table:
    """Links that tie together what matches among the texts of one leader; each text of `asked` is compared with all.

    `apart` holds the elements in which a text differs from the leader. Those that two texts both have there are no
    difference between the two, so lengths and counts give their exact overlap.
    """
    node, length = texts["node"].to_numpy(), texts["length"].to_numpy().astype(np.int64)
    apart = texts["apart"].combine_chunks()
    size = apart.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    kinds, element = np.unique(apart.flatten().to_numpy(zero_copy_only=False), return_inverse=True)
    holders = np.repeat(np.arange(len(node)), size)[np.argsort(element, kind="stable")]
    held = np.bincount(element, minlength=len(kinds))
    first, start = np.cumsum(held) - held, np.cumsum(size) - size
    group = np.where(texts["linked"].to_numpy(), -1, np.arange(len(node)))
    links = [(node[:0], node[:0])]
    for i in np.flatnonzero(texts["asked"].to_numpy()):
        own = element[start[i] : start[i] + size[i]]
        times = held[own]
        at = np.repeat(first[own] - np.cumsum(times) + times, times) + np.arange(times.sum())
        shared = (length + length[i] - size - size[i]) // 2 + np.bincount(holders[at], minlength=len(node))
        union = length + length[i] - shared
        found = np.flatnonzero((shared / np.maximum(union, 1) >= similarity) & (group != group[i]))
        if len(found):
            groups, one = np.unique(group[found], return_index=True)
            links.append((np.full(len(one), node[i]), node[found[one]]))
            group[np.isin(group, groups)] = group[i]
    return pa.table([pa.array(np.concatenate(side)) for side in zip(*links, strict=True)], ["a", "b"])


def within_leaders(led: DataFrame, leaders: DataFrame, similarity: float) -> DataFrame:
    """Links `a`, `b` between the texts of each of `leaders`, whose texts fit in one task; many lookups take several."""
    tasks = F.ceil(F.col("elements") * F.col("others") / LOOKED_UP).cast("int")
    texts = led.join(leaders.select("leader", tasks.alias("tasks")), "leader").withColumn("linked", F.col("overlap") >= similarity)
    texts = texts.withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))
    asked = ~F.col("linked") & (F.pmod(F.xxhash64("node"), F.col("tasks")) == F.col("task"))
    texts = texts.select("leader", "task", "node", "length", "linked", asked.alias("asked"), F.concat("beyond", "lacking").alias("apart"))

    def run(texts: pa.Table) -> pa.Table:
        return links_among(texts, similarity)

    return texts.groupBy("leader", "task").applyInArrow(run, "a long, b long")


def compared(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The `root` of each `node` that is similar enough to another, from all comparisons that the classes need."""
    spark = texts.sparkSession
    overlaps, within = new_folder(spark, "overlaps"), new_folder(spark, "within")
    pairs = saved(to_compare(members, shared_leaders=True), "pairs")
    for turn in count():
        verified(pairs, texts, similarity).write.parquet(f"{overlaps}/turn={turn}")
        # One table of all turns: a union of many would be planned branch by branch.
        results = spark.read.schema(f"{RESULT}, turn int").parquet(overlaps)
        led = results.filter("led")
        # Only the texts of leaders with new ones can meet anew.
        sizes = led.groupBy("leader").agg(
            F.max("turn").alias("turn"), F.count("*").alias("texts"), F.count_if(F.col("overlap") < similarity).alias("others"), F.sum(F.size("beyond") + F.size("lacking")).alias("elements")
        )
        leaders = saved(sizes.filter((F.col("turn") == turn) & (F.col("others") > 0) & (F.col("texts") > 1)), "leaders")
        within_leaders(led, leaders.filter(F.col("elements") <= TOGETHER), similarity).write.parquet(f"{within}/turn={turn}")
        links = results.filter(F.col("overlap") >= similarity).select(F.col("node").alias("a"), F.col("leader").alias("b"))
        links = links.union(spark.read.schema("a long, b long").parquet(within).select("a", "b"))
        crowded = leaders.filter(F.col("elements") > TOGETHER)
        if crowded.isEmpty():
            return components(links)
        # Only texts of different classes so far matter.
        led = led.join(crowded.select("leader"), "leader", "left_semi").join(hubs(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
        led = led.withColumn("beyond", F.transform("beyond", lambda e: F.shiftright(e, 32).cast("int")))
        members = saved(around_leaders(saved(led, "led")), "members")
        # A pair of a small bucket is compared again if a large one needs what the text holds beyond its leader.
        done = results.select("node", "leader", F.col("led").alias("was_led"))
        new = to_compare(members).alias("new")
        same = (F.col("new.node") == done["node"]) & (F.col("new.leader") == done["leader"]) & (done["was_led"] | ~F.col("new.led"))
        pairs = saved(new.join(done, same, "left_anti"), "pairs")
        if pairs.isEmpty():
            return components(links)


def duplicate_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row for each different text: its fingerprint, `root` of its class, and class_id, the class's least doc_id."""

    def sign(texts: list[str]) -> list[pa.Array]:
        bags = [shingles(t) for t in texts]
        values = signatures(bags, COMPONENTS).view(np.int64)
        return [pa.array(list(values), pa.list_(pa.int64())), pa.array([len(b) for b in bags], pa.int32())]

    signed = map_texts(docs.select("doc_id", "text", fingerprint(F.col("text")).alias("fingerprint")), sign, "signature array<long>, length int")
    different = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.first("length").alias("length"))
    nodes = saved(different.withColumn("node", F.monotonically_increasing_id()), "texts")

    band = lambda i: F.xxhash64(i, F.slice("signature", i * BAND + 1, BAND))
    entries = nodes.select("node", "length", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    shared = saved(entries.join(sizes, "bucket"), "buckets")
    meetings = shared.groupBy("node").agg(F.sum("size").alias("meetings"))
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), fingerprint(F.col("text")).alias("fingerprint"))
    wanted = nodes.join(meetings.select("node"), "node").select("node", F.col("doc_id").alias("first_id"), F.col("fingerprint").alias("wanted"))
    texts = saved(
        own.join(wanted, (F.col("fingerprint") == F.col("wanted")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
        .select("node", "text")
        .dropDuplicates(["node"]),
        "candidates",
    )
    roots = compared(shared.drop("size").join(meetings, "node").withColumn("root", F.col("node")), texts, similarity)
    rooted = saved(nodes.select("node", "fingerprint", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "classes")
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rooted.join(least, "root").select("fingerprint", "root", "class_id")


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The class of every document: doc_id and class_id, the least doc_id of its class.

    A document without a near duplicate is alone in its class. Null, empty and blank texts form one class. A text under
    five words is a single run of words, so it matches equal texts only. Repeated rows are in one class, once each. A
    class whose doc_ids are all null has a null class_id.
    """
    own = docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint"))
    return own.join(duplicate_classes(docs, similarity), "fingerprint").select("doc_id", "class_id")


def without_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents with one row of each class: that of the least doc_id; columns stay as they are."""
    own = docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint"), F.struct(*docs.columns).alias("row"))
    kept = own.join(duplicate_classes(docs, similarity), "fingerprint").filter(F.col("doc_id").eqNullSafe(F.col("class_id")))
    return kept.dropDuplicates(["root"]).select("row.*")
