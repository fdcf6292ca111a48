"""Product pairs with large orders, and payments shared among items to the cent."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from starloom.operators.baskets import product_pairs_min_support
from starloom.operators.sales import item_payment_allocation


@pytest.mark.parametrize("min_orders,large_order", [(2, 1000), (2, 5), (3, 5), (4, 2)])
def test_pairs_are_counted_alike_in_large_and_ordinary_orders(spark, min_orders, large_order):
    rng = random.Random(7)
    baskets = {f"o{i}": {f"p{rng.randrange(40)}" for _ in range(rng.choice([1, 2, 3, 4, 12, 25]))} for i in range(40)}
    baskets["twin"] = set(baskets["o1"]) | {"rare"}
    rows = [(o, p) for o, products in baskets.items() for p in products for _ in range(rng.randint(1, 2))]
    items = spark.createDataFrame([*rows, ("unknown", "p1"), ("unknown", "p2"), ("o1", None), (None, "p1")],
                                  "order_id string, product_id string")
    orders = spark.createDataFrame([(o,) for o in baskets], "order_id string")
    together = Counter(pair for products in baskets.values() for pair in combinations(sorted(products), 2))
    found = product_pairs_min_support(orders, items, min_orders, large_order).collect()
    assert {(r[0], r[1]): r[2] for r in found} == {p: n for p, n in together.items() if n >= min_orders}
    assert len(found) == len({r[:2] for r in found})


def test_a_huge_order_does_not_make_all_its_pairs(spark):
    size = 30_000  # all pairs would be 450 million rows
    items = spark.range(size).selectExpr("'huge' as order_id", "cast(id as string) as product_id").union(
        spark.range(size).selectExpr("concat('o', id div 2) as order_id", "cast(id as string) as product_id"))
    orders = items.select("order_id").distinct()
    found = product_pairs_min_support(orders, items, 2)
    assert found.count() == size // 2 and found.where("orders = 2").count() == size // 2


def allocated(spark, items, payments):
    item_rows = spark.createDataFrame(
        [(o, i, "p", "s", Decimal(price), Decimal(freight)) for o, i, price, freight in items],
        "order_id string, order_item_id string, product_id string, seller_id string, price decimal(38,9), freight_value decimal(38,9)")
    payment_rows = spark.createDataFrame(
        [(o, i, "card", 1, Decimal(v)) for i, (o, v) in enumerate(payments)],
        "order_id string, payment_sequential long, payment_type string, payment_installments long, payment_value decimal(38,9)")
    orders = spark.createDataFrame([(o,) for o in {i[0] for i in items} - {"unknown"}], "order_id string")
    found = item_payment_allocation(orders, item_rows, payment_rows).collect()
    return sorted((r.order_id, r.order_item_id, str(r.paid_value.normalize())) for r in found)


def test_shares_add_up_to_the_payments(spark):
    items = [("a", "1", "10", "0"), ("a", "2", "5", "5"), ("a", "10", "8", "2"), ("b", "2", "0", "0"), ("b", "1", "0", "0"),
             ("c", "1", "3", "1"), ("d", "1", "1", "0.5"), ("d", "1", "1", "0.5"), ("unknown", "1", "1", "1"),
             ("e", "1", "999999999", "0"), ("e", "2", "0.000000001", "0")]
    payments = [("a", "70"), ("a", "30"), ("b", "0.05"), ("d", "0.013"), ("unknown", "5"), ("e", "999999999.99")]
    assert allocated(spark, items, payments) == [
        ("a", "1", "33.34"), ("a", "10", "33.33"), ("a", "2", "33.33"), ("b", "1", "0.03"), ("b", "2", "0.02"),
        ("c", "1", "0"), ("d", "1", "0"), ("d", "1", "0.013"), ("e", "1", "999999999.99"), ("e", "2", "0")]
