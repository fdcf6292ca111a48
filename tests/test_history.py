"""The history of a reloaded table: versions, periods, repeats and crashes."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

import pytest

from starloom.operators.history import TableHistory
from starloom.sources.tables import TableStore

TIMES = [datetime(2024, 1, day, 12, tzinfo=timezone.utc) for day in (1, 2, 3, 4)]


def loads(spark):
    rows = [[(1, "new", None), (2, "new", 5)],
            [(1, "paid", None), (2, "new", 5), (3, None, None)],
            [(1, "paid", 7), (3, None, None), (None, "?", 0)]]
    return [spark.createDataFrame(r, "id int, status string, value int") for r in rows]


def versions(history):
    def day(time):
        return time and time.day

    return sorted(((*r[:3], day(r.valid_from), day(r.valid_to)) for r in history.read().collect()), key=str)


EXPECTED = sorted([(1, "new", None, 1, 2), (1, "paid", None, 2, 3), (1, "paid", 7, 3, None), (2, "new", 5, 1, None),
                   (3, None, None, 2, None), (None, "?", 0, 3, None)], key=str)


def test_a_load_that_died_halfway_is_run_again(spark, monkeypatch):
    store = TableStore(spark, tempfile.mkdtemp())
    history = TableHistory(store, "t", ["id"])
    first, second, third = loads(spark)
    history.update(first, TIMES[0])
    before = versions(history)
    with monkeypatch.context() as m:
        m.setattr(store, "replace", lambda *_: (_ for _ in ()).throw(RuntimeError("lost")))
        with pytest.raises(RuntimeError):
            history.update(second, TIMES[1])
    assert versions(history) == before
    history.update(second, TIMES[1])
    history.update(third, TIMES[2])
    assert versions(history) == EXPECTED
