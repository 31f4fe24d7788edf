"""Small made-up documents for the corpus operators."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(f"{rng.choice('bcdfglmnprst')}{rng.choice('aeiou')}{rng.choice(['n', 'r', 'st', 'lo', 'mi'])}" for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Shared passages, copies, periodic and blank texts, accents and a very long text."""
    rng = random.Random(5)
    shared, other = sentence(rng, 60), sentence(rng, 45)
    texts: list[str | None] = [None, "", "   \n\t ", "one", "É ü ñ é", "a" * 400, "ab" * 300, "tick tock " * 80]
    texts += [f"{sentence(rng, 30)} {shared} {sentence(rng, 25)}" for _ in range(4)]
    texts += [f"{other}\n{other}", other.upper(), f"{sentence(rng, 12)}\n{shared[:200]}", f"{shared} {other}"]
    texts += [sentence(rng, 80)] * 3 + [sentence(rng, 6000)]
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    rows = [(i, t, None if i % 5 == 0 else "xx", None if i % 4 == 0 else f"s{i % 3}", None) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)
