"""Small made-up tables for the text operators: odd rows, clashing column names, empty tables."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "sun", "ve") for b in ("ra", "no", "pel", "sti", "do", "gru", "fen")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", ", ", ".\n"]) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """Made up for the tests: (doc_id, text) with copies, near copies, nulls, empty, short and long texts."""
    base = prose(1, 300)
    near = base.replace(base.split()[150], "changed", 1)
    shared = prose(2, 120)
    return [
        (1, base), (2, base), (3, near), (4, None), (5, ""), (6, "  \n \t"), (7, "two words"), (8, "Two  WORDS"),
        (9, prose(3, 200) + "\n" + shared), (10, shared + "\n" + prose(4, 200)), (11, "é" * 900), (12, "ab " * 700),
        (13, prose(5, 9000)), (13, "same id, other text"), (1, base), (None, base), (14, "a\x00b\r\n c" * 60),
    ]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with the usual columns and some whose names operators use themselves."""
    rows = [(i, t, None if k % 5 == 0 else "en", "src0", 0, "x", k) for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_lines int, component_id string, score int")


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
