"""Periodic runs of words against comparing every word with every other."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from starloom.llm import periodic


def runs_by_comparison(ids: list[int], least: int) -> list[tuple[int, int, int]]:
    found, n = {}, len(ids)
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and ids[end] == ids[end - period]:
                end += 1
            if end - start >= max(least, 3 * period):
                found.setdefault((start, end), period)
            start = max(end - period, start) + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


@pytest.mark.parametrize("least", [24, 3, 60])
def test_runs_are_those_found_by_comparing_all_words(least):
    rng = random.Random(least)
    for _ in range(400):
        ids = []
        while len(ids) < rng.randint(0, 300):
            unit = [rng.randrange(rng.choice([2, 3, 50])) for _ in range(rng.randint(1, 40))]
            unit = unit * rng.randint(1, 3) + [rng.randrange(60) for _ in range(rng.randint(0, 4))]
            stretch = unit * rng.choice([1, 1, 3, 4, 9])
            ids += stretch[:len(stretch) - rng.randrange(len(unit))]
        assert periodic.periodic_runs(np.array(ids, np.int64), least) == runs_by_comparison(ids, least), ids


def test_many_equal_words_and_long_periods():
    ids = np.concatenate([np.zeros(50_000, np.int64), np.tile(np.arange(1, 9_001), 4)])
    assert periodic.periodic_runs(ids) == [(0, 50_000, 1), (50_000, 36_000, 9_000)]


def test_texts_collapse_to_the_first_period(spark):
    rows = [(1, "so it goes " * 8 + "end", "x"), (1, "so it goes " * 8 + "end", "x"), (2, None, None), (3, " \n", ""),
            (None, "é\tü  " * 12, ""), (4, "a b c " * 7, "")]
    texts = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(map(tuple, periodic.collapse_runs(texts).collect()), key=lambda r: (r[0] is None, r[0]))
    assert found == [
        (1, 25, [(0, 24, 3)], "so it goes end"), (1, 25, [(0, 24, 3)], "so it goes end"),
        (2, 0, [], ""), (3, 0, [], ""), (4, 21, [], ("a b c " * 7).strip()), (None, 24, [(0, 24, 2)], "é ü")]
    assert periodic.collapse_runs(texts.limit(0)).count() == 0


def test_the_summary_names_the_run_with_most_periods(spark):
    text = "a b c d " * 8 + "w x " * 12 + "y z " * 12 + "q"
    row = periodic.run_summary(spark.createDataFrame([(7, text), (8, "none")], "doc_id long, text string")).orderBy("doc_id")
    digest = hashlib.sha256(b"0,32,4\n32,24,2\n56,24,2\n").hexdigest()
    assert list(map(tuple, row.collect())) == [
        (7, 3, 32, 24, 2, 12_000, digest, hashlib.sha256(b"a b c d w x y z q").hexdigest()),
        (8, 0, None, None, None, None, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"none").hexdigest())]
