"""Data-quality checks and reports over raw and staging tables.

* ``check_unique`` / ``check_not_null``: the two column tests; an empty result passes.
* ``conversion_error_report``: raw values the strict or safe staging conversions
  reject, found before staging runs, judged by the very predicates staging uses.
* ``orphan_key_report``: child rows whose foreign key finds no parent row.
* ``duplicate_row_report``: exact repeated rows per raw table.

Each report is one aggregation per table with map-side combine. Orphan keys
are counted per distinct child key before meeting the parent keys, so a key
holding a large share of the child rows arrives at the join as one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.conversions import (
    is_decimal_text,
    is_integer_text,
    is_timestamp_text,
    parse_timestamp_safe_sql,
)
from starloom.plans.staging import ORDER_TIMESTAMPS, PRODUCT_MEASURES, with_staging_sql
from starloom.schemas import RAW_TABLES


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring in two or more rows, with their count."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


# Converted staging columns: raw table -> [(column, rule, mode)].
CONVERSIONS: dict[str, list[tuple[str, str, str]]] = {
    "raw_orders": [(c, "timestamp", "strict") for c in ORDER_TIMESTAMPS],
    "raw_order_items": [("shipping_limit_date", "timestamp", "strict"),
                        ("price", "decimal", "strict"), ("freight_value", "decimal", "strict")],
    "raw_order_payments": [("payment_sequential", "integer", "strict"),
                           ("payment_installments", "integer", "strict"),
                           ("payment_value", "decimal", "strict")],
    "raw_order_reviews": [("review_creation_date", "timestamp", "safe"),
                          ("review_answer_timestamp", "timestamp", "safe")],
    "raw_products": [(src, "decimal", "strict") for src, _ in PRODUCT_MEASURES],
}

_VALID = {"timestamp": is_timestamp_text, "decimal": is_decimal_text, "integer": is_integer_text}


def _rejects(col: str, rule: str) -> Column:
    c = F.col(col)
    return c.isNotNull() & ~_VALID[rule](c)


def conversion_errors(table: str, raw: DataFrame) -> DataFrame:
    """Rejected (column, value, mode) cells of one raw table, counted per value.

    One scan of the converted columns: each row yields the cells it fails, if any.
    """
    cells = F.array(*[
        F.when(_rejects(col, rule),
               F.struct(F.lit(col).alias("column"), F.col(col).alias("value"), F.lit(mode).alias("mode")))
        for col, rule, mode in CONVERSIONS[table]])
    failed = raw.select(F.explode(F.filter(cells, lambda x: x.isNotNull())).alias("cell"))
    return (failed.groupBy(F.col("cell.column").alias("column"), F.col("cell.value").alias("value"),
                           F.col("cell.mode").alias("mode"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table"), "column", "value", "mode", "rows"))


def conversion_error_report(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Rejected values of every converted staging column, per raw table and column."""
    return reduce(DataFrame.unionByName,
                  [conversion_errors(t, raw_tables[t]) for t in CONVERSIONS])


# Foreign keys of the marketplace tables: (child table, column, parent table, column).
RELATIONS = (
    ("raw_order_items", "order_id", "raw_orders", "order_id"),
    ("raw_order_payments", "order_id", "raw_orders", "order_id"),
    ("raw_order_reviews", "order_id", "raw_orders", "order_id"),
    ("raw_orders", "customer_id", "raw_customers", "customer_id"),
    ("raw_order_items", "product_id", "raw_products", "product_id"),
    ("raw_order_items", "seller_id", "raw_sellers", "seller_id"),
    ("raw_products", "product_category_name", "raw_product_category_name", "product_category_name"),
    ("raw_closed_deals", "mql_id", "raw_marketing_qualified_leads", "mql_id"),
    ("raw_closed_deals", "seller_id", "raw_sellers", "seller_id"),
)


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
            relation: str) -> DataFrame:
    """One row: child rows with a key, those whose key has no parent, and distinct such keys."""
    keys = (child.where(F.col(child_col).isNotNull())
            .groupBy(F.col(child_col).alias("k")).agg(F.count(F.lit(1)).alias("n")))
    parents = parent.select(F.col(parent_col).alias("k")).distinct().withColumn("found", F.lit(True))
    matched = keys.join(parents, "k", "left")
    missing = F.col("found").isNull()
    return matched.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.when(missing, 1)).alias("orphan_keys"),
    ).select(F.lit(relation).alias("relation"), "child_rows", "orphan_rows", "orphan_keys")


def orphan_key_report(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per foreign-key relation: child rows, orphan rows and distinct orphan keys."""
    parts = [orphans(raw_tables[c], cc, raw_tables[p], pc, f"{c}.{cc}->{p}.{pc}")
             for c, cc, p, pc in RELATIONS]
    return reduce(DataFrame.unionByName, parts)


def duplicate_rows(table: str, df: DataFrame) -> DataFrame:
    """One row: all rows, distinct rows (NULL equal to NULL) and the repeats."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                      F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(table).alias("table"), "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"))


def duplicate_row_report(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct rows and exact repeated rows."""
    return reduce(DataFrame.unionByName, [duplicate_rows(t, df) for t, df in raw_tables.items()])


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of the all-string ``tables``: rows, NULLs, distinct values, range and longest text.

    All columns are profiled in one pass over each table: every task first reduces its
    cells to the distinct values of each column, so a value that fills a column
    travels once per task. A table without rows is listed with zeros.
    """
    cells = [df.select(F.explode(F.array(*[F.struct(F.lit(table).alias("table"), F.lit(c).alias("column"), F.col(c).alias("value"))
                                           for c in df.columns])).alias("cell")).select("cell.*")
             for table, df in tables.items()]
    values = reduce(DataFrame.unionByName, cells).groupBy("table", "column", "value").agg(F.count(F.lit(1)).alias("n"))
    found = values.groupBy("table", "column").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.max(F.length("value")).cast("bigint").alias("max_length"))
    names = [(table, c) for table, df in tables.items() for c in df.columns]
    listed = found.sparkSession.createDataFrame(names, "table string, column string")
    return listed.join(found, ["table", "column"], "left").na.fill(0, ["rows", "nulls", "distinct_values"])


# --- reference SQL (DuckDB) -------------------------------------------------------

CHECK_UNIQUE_REVIEW_ID_SQL = with_staging_sql("""
select review_id as value, count(*) as occurrences
from stg_order_reviews where review_id is not null
group by review_id having count(*) > 1""", "stg_order_reviews")

CHECK_NOT_NULL_ORDER_APPROVED_AT_SQL = with_staging_sql(
    "select * from stg_orders where order_approved_at is null", "stg_orders")

_SQL_VALID = {
    "timestamp": lambda c: f"{parse_timestamp_safe_sql(c)} is not null",
    "decimal": lambda c: (f"(regexp_full_match({c}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
                          f"and try_cast({c} as decimal(38, 9)) is not null)"),
    "integer": lambda c: f"(regexp_full_match({c}, '[+-]?[0-9]+') and try_cast({c} as bigint) is not null)",
}

CONVERSION_ERROR_REPORT_SQL = "\nunion all\n".join(
    f"select '{t}' as \"table\", '{c}' as \"column\", {c} as value, '{mode}' as mode, count(*) as rows "
    f"from {t} where {c} is not null and not {_SQL_VALID[rule](c)} group by {c}"
    for t, cols in CONVERSIONS.items() for c, rule, mode in cols)

ORPHAN_KEY_REPORT_SQL = "\nunion all\n".join(
    f"select '{c}.{cc}->{p}.{pc}' as relation, count(*) as child_rows, "
    f"count(*) filter (where {cc} not in (select {pc} from {p} where {pc} is not null)) as orphan_rows, "
    f"count(distinct {cc}) filter (where {cc} not in (select {pc} from {p} where {pc} is not null)) "
    f"as orphan_keys from {c} where {cc} is not null"
    for c, cc, p, pc in RELATIONS)

RAW_TABLE_NAMES = ("raw_orders", "raw_order_items", "raw_order_payments", "raw_order_reviews",
                   "raw_customers", "raw_products", "raw_sellers", "raw_product_category_name",
                   "raw_geolocation", "raw_marketing_qualified_leads", "raw_closed_deals")

DUPLICATE_ROW_REPORT_SQL = "\nunion all\n".join(
    f"select '{t}' as \"table\", count(*) as rows, (select count(*) from (select distinct * from {t})) "
    f"as distinct_rows, count(*) - (select count(*) from (select distinct * from {t})) as duplicate_rows "
    f"from {t}" for t in RAW_TABLE_NAMES)

PROFILE_RAW_TABLES_SQL = "\nunion all\n".join(
    f"""select '{t.name}' as "table", '{c}' as "column", count(*) as rows, count(*) - count({c}) as nulls,
       count(distinct {c}) as distinct_values, min({c}) as min_value, max({c}) as max_value,
       max(length({c})) as max_length from {t.name}""" for t in RAW_TABLES for c in t.columns)
