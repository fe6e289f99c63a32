"""Toxicity scores from gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The features are densities: of words from an insult lexicon, of such words close to a second-person pronoun, of
capitals, of exclamation and other punctuation, and of words disguised by digits or symbols. The lexicon is a short
general list and the stems that toxic training documents hold far more often than others: many languages inflect
insults, so a stem is any beginning of a word with four to ten letters.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episcope.llm.storage import saved
from episcope.llm.text import held_out, labelled, map_texts

#: Common insults, known before any training.
INSULTS = frozenset(
    "clown coward creep cretin disgusting dumb dumbass filth freak garbage idiot imbecile jerk loser lowlife moron pathetic pig"
    " scum stupid trash ugly useless vermin worthless abschaum dummkopf idiotin trottel versager widerlich connard débile imbécile"
    " minable ordure asqueroso basura estúpido idiota imbécil inútil".split()
)
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu toi te ton ta vous votre tú ti usted vosotros".split())
WORD = re.compile(r"[^\W_]+(?:[*@$!'’-]+[^\W_]+)*")
DISGUISED = re.compile(r"[*@$!\d]")
LETTERS = str.maketrans("013457@$!*", "oieastasi ")
STEMS = range(4, 11)
FEATURES = ["insults", "learned", "any_insult", "any_learned", "near_second_person", "disguised", "disguised_insults", "capitals", "exclamations", "punctuation"]


def features(text: str, learned: frozenset[str], openings: frozenset[str]) -> list[float]:
    """The values of FEATURES for one text, zeros for one without words; `openings` are the first four letters of `learned`."""
    words = WORD.findall(text.lower())
    if not words:
        return [0.0] * len(FEATURES)
    insults = [i for i, w in enumerate(words) if w in INSULTS]
    known = [i for i, w in enumerate(words) if w[:4] in openings and any(w[:k] in learned for k in STEMS)]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 3) : i + 4]) for i in {*insults, *known})
    disguised = [w.translate(LETTERS).replace(" ", "") for w in words if DISGUISED.search(w) and not w.isdigit()]
    hidden = sum(w in INSULTS or any(w[:k] in learned for k in STEMS) for w in disguised)
    n, length = len(words), len(text)
    marks = text.count("!")
    letters = sum(map(str.isupper, text)) if not text.islower() else 0
    points = sum(map(text.count, ".,;:?\"'()"))
    return [
        len(insults) / n, len(known) / n, min(len(insults), 5), min(len(known), 5), near / n,
        len(disguised) / n, hidden / n, letters / length, marks / length, points / length,
    ]


def toxic_stems(sample: DataFrame, min_documents: int = 4, ratio: float = 12.0, most: int = 5000) -> frozenset[str]:
    """The `most` stems at most that are `ratio` times as frequent among toxic documents as among clean ones."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"[\p{L}]+"), F.lit(0)))
    stems = F.array_distinct(F.flatten(F.transform(F.filter(words, lambda w: F.length(w) >= STEMS[0]), lambda w: F.array(*[F.left(w, F.lit(k)) for k in STEMS]))))
    totals = sample.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    if not totals["toxic"] or not totals["clean"]:
        return frozenset()
    counted = sample.select("label", F.explode(stems).alias("stem")).groupBy("stem").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    odds = (F.col("toxic") / totals["toxic"]) / ((F.col("clean") + 0.5) / totals["clean"])
    rows = counted.filter((F.col("toxic") >= min_documents) & (odds >= ratio)).orderBy(F.desc("toxic"), "stem").limit(most).collect()
    return frozenset(r["stem"] for r in rows)


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, max_documents: int = 12000, trees: int = 20) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score (0 to 1, higher is more toxic) and predicted.

    Fits on at most `max_documents` labelled documents: two thirds grow the trees and give the lexicon, one third
    calibrates their margin. The score is a function of the text alone; null and empty texts count as texts without
    words. Repeated rows are scored each. With labels of one class only, or none, every score is that class's share.
    """

    def measured(texts: DataFrame, learned: frozenset[str]) -> DataFrame:
        openings = frozenset(stem[:4] for stem in learned)
        add = lambda batch: [pa.array([np.array(features(t, learned, openings)) for t in batch], pa.list_(pa.float64()))]
        return map_texts(texts, add, "measures array<double>").withColumn("features", array_to_vector("measures"))

    growing = F.pmod(F.xxhash64("text", "doc_id"), F.lit(3)) > 0
    sample = saved(labelled(docs, labels, "toxic", max_documents).dropDuplicates(["doc_id"]).withColumn("growing", growing), "toxicity-sample")
    learned = toxic_stems(sample.filter("growing"))
    training = saved(measured(sample, learned).drop("features"), "toxicity-features")
    training = training.withColumn("features", array_to_vector("measures"))
    shares = {r["growing"]: r for r in training.groupBy("growing").agg(F.avg("label").alias("share"), F.count("*").alias("n")).collect()}
    scored = docs.select("doc_id", "text")
    if any(g not in shares or shares[g]["share"] in (0, 1) for g in (True, False)):
        n = sum(r["n"] for r in shares.values())
        share = sum(r["share"] * r["n"] for r in shares.values()) / n if n else 0.0
        scored = scored.withColumn("score", F.lit(float(share)))
    else:
        forest = GBTClassifier(maxIter=trees, maxDepth=3, seed=7, maxBins=64).fit(training.filter("growing"))
        margin = vector_to_array("rawPrediction")[1].alias("margin")
        held = forest.transform(training.filter("not growing")).select("label", margin)
        steps = IsotonicRegression(featuresCol="margin").fit(held)
        scored = steps.transform(forest.transform(measured(scored, learned)).select("doc_id", margin)).withColumnRenamed("prediction", "score")
    score = F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))
    return scored.select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), score.alias("score"), (score >= threshold).cast("int").alias("predicted"))
