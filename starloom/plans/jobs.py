"""The batch jobs: load landing exports into raw tables, build staging and the star.

* ``ingest_export`` cleans one export (quote-blind split, null tokens, column
  normalization), writes it as cleaned CSV, loads that CSV under the raw
  table's declared schema and replaces the raw table.
* ``ingest_all`` does so for the eleven exports in a fixed order and stops at
  the first failure: earlier tables are new, that one and later ones keep their
  previous rows.
* ``build_staging`` types the nine raw tables into staging tables.
* ``build_star`` stores staging first, then the six dimensions and the fact
  from the stored staging tables, so a conversion error stops the job before
  any star table is touched.
* ``full_refresh`` is the daily run: ``ingest_all`` then ``build_star``.

Each job returns (table, rows) pairs of the tables it replaced. Every table is
replaced through ``TableStore``, so a failed write keeps the previous version.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import marts
from starloom.plans.staging import STAGING_MODELS
from starloom.schemas import RAW_TABLES, RawTable, export_table
from starloom.sources.csv_files import load_clean_csv, write_clean_csv
from starloom.sources.landing import clean_lines, export_kinds, export_of, header_widths, in_export, render_fields
from starloom.sources.tables import TableStore

REPORT_SCHEMA = "table string, rows bigint"

# Independent table writes submitted to Spark at the same time.
CONCURRENT_WRITES = 4


class ExportHeaderError(ValueError):
    """An export's header width differs from its raw table's declared schema."""


def export_lines(lines: DataFrame, export: str) -> DataFrame:
    """The landing lines of one export (all files of its directory), leaving the others unread."""
    return lines.where(in_export(export))


def export_problems(lines: DataFrame, tables: list[RawTable]) -> dict[str, Exception]:
    """Problems of each export, found in one aggregation over all header lines.

    An export fails when it has no file, or a file whose header width is not
    its table's width. Only one row per file reaches the driver.
    """
    widths = (header_widths(lines.where(F.col("line_no") == 1))
              .select(export_of("path").alias("export"), "width")
              .groupBy("export")
              .agg(F.count(F.lit(1)).alias("files"), F.collect_set("width").alias("widths"))
              .collect())
    found = {r["export"]: (r["files"], r["widths"]) for r in widths}
    problems: dict[str, Exception] = {}
    for table in tables:
        files, seen = found.get(table.export, (0, []))
        if files == 0:
            problems[table.export] = FileNotFoundError(f"landing export {table.export} has no file")
        elif any(w != table.width for w in seen):
            problems[table.export] = ExportHeaderError(
                f"export {table.export} has a file with a header width in {sorted(seen)}, "
                f"not the {table.width} columns of {table.name}")
    return problems


def check_export(lines: DataFrame, table: RawTable) -> None:
    """Fail when the export has no file, or a file whose header width is not the schema's."""
    problem = export_problems(lines, [table]).get(table.export)
    if problem is not None:
        raise problem


def cleaned_table(lines: DataFrame, table: RawTable, kinds: list[str] | None = None) -> DataFrame:
    """An export's lines cleaned, normalized and bound to the raw table's columns.

    The export's header width must already match the table (``check_export``).
    ``kinds`` are the export's column kinds if already inferred.
    """
    cleaned = clean_lines(lines, width=table.width)
    if kinds is None:
        kinds = export_kinds(cleaned).get(table.export, ["text"] * table.width)
    return cleaned.select(*[c.alias(name) for c, name in zip(render_fields(kinds), table.columns)])


def write_cleaned(lines: DataFrame, table: RawTable, clean_root: str,
                  kinds: list[str] | None = None) -> str:
    """Write one checked export as cleaned CSV; returns its folder."""
    clean_folder = f"{clean_root.rstrip('/')}/{table.export}"
    write_clean_csv(cleaned_table(lines, table, kinds), clean_folder)
    return clean_folder


def load_export(spark: SparkSession, lines: DataFrame, table: RawTable, store: TableStore,
                clean_root: str, kinds: list[str] | None = None) -> int:
    """Write one checked export as cleaned CSV, load it and replace its raw table."""
    clean_folder = write_cleaned(lines, table, clean_root, kinds)
    return store.replace(table.name, load_clean_csv(spark, clean_folder, table))


def ingest_export(spark: SparkSession, lines: DataFrame, export: str, store: TableStore,
                  clean_root: str) -> int:
    """Clean one export, write its cleaned CSV, load it and replace its raw table."""
    table = export_table(export)
    mine = export_lines(lines, export)
    check_export(mine, table)
    return load_export(spark, mine, table, store, clean_root)


def ingest_all(spark: SparkSession, lines: DataFrame, store: TableStore,
               clean_root: str) -> list[tuple[str, int]]:
    """Ingest the eleven exports in load order, stopping at the first failure.

    All exports' headers are checked and all column kinds inferred in two
    passes over the lines; the cleaned CSV files are then written several at
    a time, and the raw tables loaded from them strictly in order. Exports
    before a failing one are replaced, it and later ones are not.
    """
    tables = list(RAW_TABLES)
    good, written, failure = write_cleaned_exports(lines, tables, clean_root)
    report = []
    for t, future in zip(good, written):
        if future.exception() is not None:
            raise future.exception()
        report.append((t.name, store.replace(t.name, load_clean_csv(spark, future.result(), t))))
    if failure is not None:
        raise failure
    return report


def write_cleaned_exports(lines: DataFrame, tables: list[RawTable], clean_root: str):
    """Write cleaned CSV for the exports before the first failing one, several at a time.

    Returns the written exports, one future per export (its folder or its
    error), and the first export's problem if one failed its check.
    """
    problems = export_problems(lines, tables)
    first_bad = next((i for i, t in enumerate(tables) if t.export in problems), len(tables))
    good = tables[:first_bad]
    kinds: dict[str, list[str]] = {}
    if good:
        widths = {t.export: t.width for t in good}
        checked = lines.where(export_of("path").isin(list(widths)))
        kinds = export_kinds(clean_lines(checked, width=widths))

    def write(t: RawTable) -> str:
        return write_cleaned(export_lines(lines, t.export), t, clean_root,
                             kinds.get(t.export, ["text"] * t.width))

    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        written = [pool.submit(inheritable_thread_target(write), t) for t in good]
    failure = problems[tables[first_bad].export] if first_bad < len(tables) else None
    return good, written, failure


def replace_tables(store: TableStore, builds: dict[str, Callable[[], DataFrame]],
                   concurrency: int = CONCURRENT_WRITES) -> list[tuple[str, int]]:
    """Replace independent tables, several Spark jobs at a time.

    Every table is written (or fails) on its own; the report follows the
    order of ``builds``. If any write failed, the first failure in that order
    is raised after all writes have finished, so no write is left half-done.
    """
    def write(name: str, build: Callable[[], DataFrame]) -> int:
        return store.replace(name, build())

    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        futures = {name: pool.submit(inheritable_thread_target(write), name, build)
                   for name, build in builds.items()}
    report = []
    for name, future in futures.items():
        error = future.exception()
        if error is not None:
            raise error
        report.append((name, future.result()))
    return report


def build_staging(store: TableStore,
                  raw: Callable[[str], DataFrame] | None = None) -> list[tuple[str, int]]:
    """Replace the nine staging tables from the raw tables.

    ``raw`` reads a raw table by name; by default the store's own raw tables.
    A table whose strict conversion fails keeps its previous version.
    """
    read_raw = raw or store.read
    builds = {name: (lambda raw_name=raw_name, model=model: model(read_raw(raw_name)))
              for name, (raw_name, model) in STAGING_MODELS.items()}
    return replace_tables(store, builds)


def build_marts(store: TableStore) -> list[tuple[str, int]]:
    """Replace the six dimensions and the sales fact from the stored staging tables."""
    s = store.read
    models = {
        "dim_customers": lambda: marts.dim_customers(s("stg_customers")),
        "dim_geolocation": lambda: marts.dim_geolocation(s("stg_geolocation")),
        "dim_sellers": lambda: marts.dim_sellers(s("stg_sellers")),
        "dim_reviews": lambda: marts.dim_reviews(s("stg_order_reviews")),
        "dim_products": lambda: marts.dim_products(
            s("stg_products"), s("stg_product_category_name_translation")),
        "dim_orders": lambda: marts.dim_orders(
            s("stg_orders"), s("stg_order_items"), s("stg_order_payments")),
        "fact_sales": lambda: marts.fact_sales(
            s("stg_orders"), s("stg_order_items"), s("stg_order_payments")),
    }
    return replace_tables(store, models)


def build_star(store: TableStore,
               raw: Callable[[str], DataFrame] | None = None) -> list[tuple[str, int]]:
    """Staging first; the star tables only after every staging table is stored."""
    return build_staging(store, raw) + build_marts(store)


def full_refresh(spark: SparkSession, lines: DataFrame, store: TableStore,
                 clean_root: str) -> list[tuple[str, int]]:
    """The daily run: ingest every export, then rebuild staging and the star."""
    return ingest_all(spark, lines, store, clean_root) + build_star(store)


def report_frame(spark: SparkSession, report: list[tuple[str, int]]) -> DataFrame:
    """A job's (table, rows) report as a DataFrame."""
    return spark.createDataFrame(report, REPORT_SCHEMA)
