"""Small document collections that the tests build themselves."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, version long, digest string, row string, shard int"


def made_up_text(rng: random.Random, words: int) -> str:
    """Invented words in lines of about ten."""
    syllables = ["ba", "ce", "di", "fo", "gu", "hé", "jo", "ka", "li", "mö"]
    parts = ["".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(words)]
    return " ".join(word + ("\n" if i % 10 == 9 else "") for i, word in enumerate(parts))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int, str | None]]:
    """Copies, edited copies, shared passages, NULL, empty, blank, very long and repetitive texts."""
    rng = random.Random(5)
    texts = [made_up_text(rng, rng.randint(1, 120)) for _ in range(40)]
    passage = made_up_text(rng, 60)
    texts += [texts[0], texts[0], texts[1] + " end", texts[2].replace("ba", "BA", 1), texts[3][50:] + texts[4]]
    texts += [passage + made_up_text(rng, 30), made_up_text(rng, 30) + passage, passage, "  " + passage.upper()]
    texts += [None, "", None, " \n\t ", "\n\n\n", "x" * 5000, "ab " * 3000, made_up_text(rng, 30_000), "é" * 300]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(7 * i, texts[j]) for i, j in enumerate(order)]


def frame(spark, rows):
    """Documents with extra columns, named like ones that operators use inside."""
    return spark.createDataFrame([(i, t, i, "d", None, 1) for i, t in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    return frame(spark, odd_texts).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return frame(spark, [])


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
