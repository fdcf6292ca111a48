"""The purchase graph is searched by numbers, and its components are named by ids."""

from __future__ import annotations

from starloom.operators import graph


def test_links_are_pairs_of_numbers(spark, monkeypatch):
    orders = spark.createDataFrame([("o1", "c1"), ("o2", "c2"), ("o3", "c3")], "order_id string, customer_id string")
    items = spark.createDataFrame([("o1", "s1"), ("o2", "s1"), ("o3", "s2"), (None, "a")], "order_id string, seller_id string")
    customers = spark.createDataFrame([("c1", "p1"), ("c2", "b"), ("c3", "s2"), ("c4", "p4")],
                                      "customer_id string, customer_unique_id string")
    types, search = [], graph.connected_components

    def watched(edges):
        types.extend(t for _, t in edges.dtypes)
        return search(edges)

    monkeypatch.setattr(graph, "connected_components", watched)
    found = {tuple(r) for r in graph.seller_customer_components(orders, items, customers).collect()}
    assert found == {("seller", "s1", "b"), ("person", "p1", "b"), ("person", "b", "b"), ("seller", "s2", "s2"),
                     ("person", "s2", "s2"), ("seller", "a", "a"), ("person", "p4", "p4")}
    assert types == ["bigint", "bigint"]
