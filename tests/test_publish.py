"""Readers see all tables of the last accepted refresh, and nothing of others."""

from __future__ import annotations

import tempfile

import pytest

from starloom.plans.publish import PublishedTables


def build(spark, orders: int, fails: bool = False):
    def run(store, work):
        report = [("raw_orders", store.replace("raw_orders", spark.range(orders)))]
        if fails:
            raise RuntimeError("lost")
        return report + [("fact_sales", store.replace("fact_sales", spark.range(2 * orders)))]
    return run


def visible(published):
    now = published.snapshot()
    return {name: now.read(name).count() for name in now.paths}


def test_only_whole_refreshes_become_visible(spark):
    published = PublishedTables(spark, tempfile.mkdtemp())
    assert visible(published) == {}
    assert published.refresh(build(spark, 10)).accepted
    reader = published.snapshot()
    assert visible(published) == {"raw_orders": 10, "fact_sales": 20}

    rejected = published.refresh(build(spark, 4))
    assert not rejected.accepted and "raw_orders has 4 rows" in rejected.problems[0]
    with pytest.raises(RuntimeError):
        published.refresh(build(spark, 30, fails=True))
    assert visible(published) == {"raw_orders": 10, "fact_sales": 20}

    assert published.refresh(build(spark, 5)).accepted  # exactly half is enough
    assert visible(published) == {"raw_orders": 5, "fact_sales": 10}
    assert reader.read("fact_sales").count() == 20  # a reader that began earlier keeps its tables
