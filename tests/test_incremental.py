"""Tables brought up to date equal tables built anew, and unchanged ones are not written."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from starloom.plans import incremental, jobs
from starloom.plans.incremental import incremental_refresh, row_changes
from starloom.sources.parquet import MarketplaceTables
from starloom.sources.tables import TableStore


def contents(store, names):
    return {name: Counter(tuple(r) for r in store.read(name).collect()) for name in names}


def partly(raw):
    """The raw tables without some orders, payments and translations, and with other categories."""
    def read(name):
        rows = raw(name)
        if name in ("raw_orders", "raw_order_payments"):
            return rows.where("order_id is null or left(order_id, 1) > '3'")
        if name == "raw_product_category_name":
            return rows.where("product_category_name > 'd'")
        if name == "raw_products":
            return rows.selectExpr(*[f"if(left(product_id, 1) = '7', null, {c}) as {c}" if c == "product_category_name" else c
                                     for c in rows.columns])
        return rows
    return read


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tables_end_as_built_anew(spark, request, folder, monkeypatch):
    raw = MarketplaceTables(spark, request.getfixturevalue(folder)).raw
    store, anew = (TableStore(spark, f"{tempfile.mkdtemp()}/tables") for _ in range(2))
    names = [name for name, _ in jobs.build_star(anew, raw)]
    jobs.build_star(store, partly(raw))
    before, expected = contents(store, names), contents(anew, names)

    replace, written = store.replace, []

    def failing(name, rows):
        if len(written) == 2:
            raise RuntimeError("lost")
        written.append(name)
        return replace(name, rows)

    with monkeypatch.context() as m:
        m.setattr(store, "replace", failing)
        with pytest.raises(RuntimeError):
            incremental_refresh(store, raw)
    report = {name: counts for name, *counts in incremental_refresh(store, raw)}
    assert contents(store, names) == expected
    for name in names:
        removed, added = (before[name] - expected[name]).total(), (expected[name] - before[name]).total()
        assert report[name] == [0 if name in written else removed, 0 if name in written else added, expected[name].total()]

    versions = {name: len(store.versions(name)) for name in names}
    assert versions["dim_geolocation"] == versions["stg_sellers"] == 1 and versions["fact_sales"] == 2
    assert all(removed == added == 0 for _, removed, added, _ in incremental_refresh(store, raw))
    assert {name: len(store.versions(name)) for name in names} == versions


def test_rows_are_compared_by_digests(spark, small_dir, monkeypatch):
    raw = MarketplaceTables(spark, small_dir).raw
    store, compared = TableStore(spark, f"{tempfile.mkdtemp()}/tables"), []
    jobs.build_star(store, raw)

    def watched(before, after):
        compared.append(before.columns)
        return row_changes(before, after)

    monkeypatch.setattr(incremental, "row_changes", watched)
    assert all(counts[:2] == [0, 0] for _, *counts in incremental_refresh(store, raw))
    assert compared and max(map(len, compared)) <= 3
