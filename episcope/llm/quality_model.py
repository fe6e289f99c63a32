"""Quality scores from attention-based multiple-instance learning.

Only whole documents are labelled, yet junk often fills only a part of them. A document is therefore a bag of
passages. Each passage is encoded from its characters and repeated words, a gated attention learns from the document
labels which passages matter, and the attention-weighted passages decide the score.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episcope.llm.text import held_out, labelled, map_texts

PASSAGE_WORDS = 50
#: Byte classes whose shares describe a passage; the last class holds all other bytes.
CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", ".", ",", "!?", ":;'\"()-", "#*$%&", "|<>", "@/\\=+_~^`[]{}"]
CLASS_OF = np.full(256, len(CLASSES), np.uint8)
for _number, _members in enumerate(CLASSES):
    CLASS_OF[[ord(c) for c in _members]] = _number
WIDTH = len(CLASSES) + 5


def encode_passages(text: str) -> np.ndarray:
    """One row of features for every passage of 50 words; a text without words has one row of zeros."""
    words = text.split()
    rows = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), WIDTH), np.float32)
    for k in range(0, len(words), PASSAGE_WORDS):
        passage = words[k : k + PASSAGE_WORDS]
        codes = np.frombuffer(" ".join(passage).encode(), np.uint8)
        row = rows[k // PASSAGE_WORDS]
        row[: len(CLASSES) + 1] = np.bincount(CLASS_OF[codes], minlength=len(CLASSES) + 1) / len(codes)
        row[-4:] = (
            len(set(passage)) / len(passage),
            sum(map(eq, passage, passage[1:])) / len(passage),
            min(len(codes) / len(passage), 30) / 10,
            len(passage) / PASSAGE_WORDS,
        )
    return rows


class AttentionPooling:
    """Gated attention over the passages of each document, with a logistic output."""

    def __init__(self, hidden: int = 16, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.mean, self.scale = np.zeros(WIDTH), np.ones(WIDTH)
        self.weights = {
            "encode": draw(WIDTH, hidden), "encode_bias": np.zeros(hidden), "content": draw(hidden, hidden), "gate": draw(hidden, hidden),
            "attend": draw(hidden), "out": draw(hidden), "out_bias": np.zeros(1),
        }

    def forward(self, rows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Logit of each document; `lengths` tells how many rows each one has."""
        w = self.weights
        starts = np.cumsum(lengths) - lengths
        x = (rows - self.mean) / self.scale
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(h @ w["content"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        energy = (content * gate) @ w["attend"]
        weight = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), lengths))
        weight /= np.repeat(np.add.reduceat(weight, starts), lengths)
        pooled = np.add.reduceat(h * weight[:, None], starts)
        return pooled @ w["out"] + w["out_bias"], (x, h, content, gate, weight, pooled, starts)

    def gradients(self, rows: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        w = self.weights
        logits, (x, h, content, gate, weight, pooled, starts) = self.forward(rows, lengths)
        error = (1 / (1 + np.exp(-logits)) - labels) / len(labels)
        to_pooled = np.repeat(error[:, None] * w["out"], lengths, 0)
        to_weight = (to_pooled * h).sum(1)
        to_energy = weight * (to_weight - np.repeat(np.add.reduceat(weight * to_weight, starts), lengths))
        to_content = to_energy[:, None] * w["attend"] * gate * (1 - content**2)
        to_gate = to_energy[:, None] * w["attend"] * content * gate * (1 - gate)
        to_h = to_pooled * weight[:, None] + to_content @ w["content"].T + to_gate @ w["gate"].T
        to_x = to_h * (1 - h**2)
        return {
            "encode": x.T @ to_x, "encode_bias": to_x.sum(0), "content": h.T @ to_content, "gate": h.T @ to_gate,
            "attend": (content * gate).T @ to_energy, "out": pooled.T @ error, "out_bias": error.sum(keepdims=True),
        }

    def fit(self, rows: np.ndarray, lengths: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.02) -> AttentionPooling:
        """Adam over all documents at once."""
        self.mean, self.scale = rows.mean(0), rows.std(0) + 1e-3
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            for k, g in self.gradients(rows, lengths, labels).items():
                g = g + 1e-4 * self.weights[k]
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.weights[k] = self.weights[k] - rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
        return self

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1 for each text."""
        bags = [encode_passages(t) for t in texts]
        if not bags:
            return np.zeros(0)
        logits, _ = self.forward(np.concatenate(bags), np.array([len(b) for b in bags]))
        return 1 / (1 + np.exp(-logits))


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_documents: int = 6000, max_passages: int = 200) -> AttentionPooling:
    """Fits on at most `max_documents` labelled documents, of each at most `max_passages` evenly spaced passages.

    The sample is all that the fit ever holds; no labels at all leave an untrained model.
    """

    def encode(texts: list[str]) -> list[pa.Array]:
        bags = [encode_passages(t) for t in texts]
        bags = [b[np.linspace(0, len(b) - 1, max_passages).astype(int)] if len(b) > max_passages else b for b in bags]
        return [pa.array([b.ravel() for b in bags], pa.list_(pa.float32()))]

    sample = map_texts(labelled(docs, labels, "quality", max_documents), encode, "passages array<float>").dropDuplicates(["doc_id"]).toPandas()
    model = AttentionPooling()
    if len(sample):
        bags = [np.asarray(p, np.float64).reshape(-1, WIDTH) for p in sample["passages"]]
        model.fit(np.concatenate(bags), np.array([len(b) for b in bags]), sample["label"].to_numpy(float))
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, max_documents: int = 6000) -> DataFrame:
    """Quality of every document: doc_id, held_out, score (0 to 1, higher is better) and predicted.

    The score is a function of the text alone. Null and empty texts are scored as a passage without words. Repeated
    rows are scored each. Without labels the scores carry no information.
    """
    model = fit_quality_model(docs, labels, max_documents)
    scored = map_texts(docs.select("doc_id", "text"), lambda texts: [pa.array(model.scores(texts), pa.float64())], "score double")
    return scored.select(
        "doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
