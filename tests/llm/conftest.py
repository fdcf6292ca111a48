"""A session whose tests build their own small tables."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Invented texts: unique ones, near and exact copies, a shared passage, and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéßñ", k=rng.randint(2, 7))) for _ in range(800)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    passage = text(60)
    texts = [text(rng.randint(1, 300)) for _ in range(60)]
    texts += [texts[5], texts[5], texts[6][:-3] + "xyz", passage + " " + text(30), text(20) + " " + passage]
    texts += [None, "", " ", "one", "one", "🙂 " * 90, "the " * 500]
    rows = [(i, t, "en", (None, "a", "b", "ü")[i % 4], len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[7], (None, "no id " * 40, None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
