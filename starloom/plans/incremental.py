"""Bring stored staging and star tables up to date with a new daily load.

The stored staging tables are compared with the new raw tables, row by row. Only what
depends on the differing rows is computed again: the orders that gained, lost or
changed a row, and the products whose own row or category translation differs. A table
that ends up equal is not written.

Star tables are replaced before the staging tables they come from. So the differences
are still there if a run stops midway, and the next run does the rest.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans import marts
from starloom.plans.staging import STAGING_MODELS
from starloom.session import ensure_checkpoint_dir
from starloom.sources.tables import TableStore

CHANGE = "_change"
# By these, changed rows lead to the star rows that depend on them.
KEYS = {"stg_orders": "order_id", "stg_order_items": "order_id", "stg_order_payments": "order_id",
        "stg_products": "product_id", "stg_product_category_name_translation": "product_category_name"}
REPORT_SCHEMA = "table string, rows_removed bigint, rows_added bigint, rows bigint"


def _digests(rows: DataFrame, key: str | None = None) -> DataFrame:
    """Each row as its ``key`` and a 128-bit digest of all its columns, which is all that a comparison has to move."""
    values = [F.col(f"`{c}`") for c in rows.columns]
    whole = [*values, *[v.isNull() for v in values]]  # a hash alone passes over NULLs
    return rows.select(*([key] if key else []), F.xxhash64(*whole).alias("_first"), F.xxhash64(F.lit("second"), *whole).alias("_second"))


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Digests that the two hold a different number of times, and by how many more ``after`` does."""
    both = before.withColumn(CHANGE, F.lit(-1)).unionByName(after.withColumn(CHANGE, F.lit(1)))
    return both.groupBy(*before.columns).agg(F.sum(CHANGE).alias(CHANGE)).where(F.col(CHANGE) != 0)


def _removed_and_added(changes: DataFrame) -> tuple[int, int]:
    change = F.col(CHANGE)
    sums = changes.agg(F.sum(F.when(change < 0, -change)), F.sum(F.when(change > 0, change))).first()
    return sums[0] or 0, sums[1] or 0


def _having(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose key is (or, by ``left_anti``, is not) among ``keys``; NULL is a key like others."""
    key = keys.columns[0]
    wanted = keys.select(F.col(key).alias("_key"))
    return rows.join(wanted, F.col(key).eqNullSafe(F.col("_key")), how)


def _changed_keys(changes: list[DataFrame], key: str) -> DataFrame:
    return reduce(DataFrame.union, [c.select(key) for c in changes]).distinct()


def incremental_refresh(store: TableStore, raw: Callable[[str], DataFrame]) -> list[tuple[str, int, int, int]]:
    """Change the tables that ``build_star`` stored to what it would build from ``raw`` now.

    Returns each table with its rows removed, added and held. All columns count, NULL
    equals NULL, and of repeated rows each counts.
    """
    ensure_checkpoint_dir(store.spark)
    staged = {name: model(raw(raw_name)) for name, (raw_name, model) in STAGING_MODELS.items()}
    changes = {name: row_changes(_digests(store.read(name), KEYS.get(name)), _digests(rows, KEYS.get(name))).checkpoint()
               for name, rows in staged.items()}

    facts = ["stg_orders", "stg_order_items", "stg_order_payments"]
    orders = _changed_keys([changes[t] for t in facts], "order_id").checkpoint()
    of_orders = [_having(staged[t], orders).checkpoint() for t in facts]
    products, translation = staged["stg_products"], staged["stg_product_category_name_translation"]
    categories = _changed_keys([changes["stg_product_category_name_translation"]], "product_category_name")
    changed_products = _changed_keys([changes["stg_products"], _having(products, categories)], "product_id").checkpoint()

    report = []

    def update(name: str, rows: DataFrame, keys: DataFrame | None = None) -> None:
        """Replace a star table, or its rows with one of ``keys``, unless they are equal."""
        stored = store.read(name)
        key = None if keys is None else keys.columns[0]
        held = _digests(stored, key)
        removed, added = _removed_and_added(row_changes(held if keys is None else _having(held, keys), _digests(rows, key)))
        if removed or added:
            store.replace(name, rows if keys is None else _having(stored, keys, "left_anti").unionByName(rows))
        report.append((name, removed, added, store.rows(name)))

    update("dim_customers", marts.dim_customers(staged["stg_customers"]))
    update("dim_geolocation", marts.dim_geolocation(staged["stg_geolocation"]))
    update("dim_sellers", marts.dim_sellers(staged["stg_sellers"]))
    update("dim_reviews", marts.dim_reviews(staged["stg_order_reviews"]))
    update("dim_products", marts.dim_products(_having(products, changed_products), translation), changed_products)
    update("dim_orders", marts.dim_orders(*of_orders), orders)
    update("fact_sales", marts.fact_sales(*of_orders), orders)
    for name, rows in staged.items():
        removed, added = _removed_and_added(changes[name])
        if removed or added:
            store.replace(name, rows)
        report.append((name, removed, added, store.rows(name)))
    return report
