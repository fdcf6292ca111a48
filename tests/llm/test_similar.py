"""Large groups of near copies: the right components, without comparing every pair."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from starloom.llm import similar


def _near_copies(n, most_edits, seed=1):
    """Invented texts: ``n`` copies of one text, each with up to ``most_edits`` words changed."""
    rng = random.Random(seed)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(n):
        words = list(base)
        for at in rng.sample(range(len(words)), rng.randint(0, most_edits)):
            words[at] = rng.choice(["x", "y", f"own{i}"])
        texts.append(" ".join(words))
    return texts


def _component_sizes(texts, words, percent):
    sets = [{tuple(w[i:i + words]) for i in range(len(w) - words + 1)} for w in map(str.split, texts)]
    leader = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if leader[i] != leader[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                leader = [leader[i] if x == leader[j] else x for x in leader]
    return sorted(Counter(leader).values())


@pytest.mark.parametrize("block", [4, 32])
def test_components_of_a_large_group(spark, monkeypatch, block):
    monkeypatch.setattr(similar, "BLOCK", block)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = _near_copies(160, 9) + [f"{passage} " + " ".join(f"s{i}w{j}" for j in range(50)) for i in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = Counter(tuple(r.component) for r in similar.components(df, 3, 80).collect())
    assert sorted(found.values()) == _component_sizes(texts, 3, 80)


def test_rows_compared_grow_with_a_group_not_with_its_square(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 8)
    compare = similar._compare

    def rows_compared(n):
        rows = spark.sparkContext.accumulator(0)

        def counting(*args, **options):
            run = compare(*args, **options)

            def counted(batches):
                def each():
                    for batch in batches:
                        rows.add(len(batch))
                        yield batch
                return run(each())
            return counted

        monkeypatch.setattr(similar, "_compare", counting)
        df = spark.createDataFrame(list(enumerate(_near_copies(n, 2))), "doc_id long, text string")
        similar.components(df, 3, 80)
        return rows.value / df.select("text").distinct().count()

    assert rows_compared(400) < 2 * rows_compared(100)
