"""Small document tables with odd rows: nulls, empty and long texts, ties, repeated rows and clashing columns."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, n_words string, _removed string"


def sentence(rng: random.Random, words: int = 9) -> str:
    """An invented sentence."""
    return " ".join("".join(rng.choice(["ba", "ko", "ri", "tu", "men", "sal"]) for _ in range(rng.randint(1, 4))) for _ in range(words)) + "."


def article(rng: random.Random, lines: int = 6) -> str:
    return "\n".join(sentence(rng) + " " + sentence(rng) for _ in range(lines))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    rng = random.Random(5)
    texts = [article(rng) for _ in range(30)]
    near = texts[3].replace(texts[3].split()[40], "changed", 1)
    odd = [(100, None), (101, ""), (None, texts[4]), (None, None), (102, " \n\t "), (103, "one"), (104, near), (105, texts[5]), (105, texts[5])]
    odd.append((106, " ".join(article(rng, 40) for _ in range(10))))
    return [(i, t, "x", None) for i, t in [*enumerate(texts), *odd]]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
