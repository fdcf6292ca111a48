"""Quoted CSV whose records span lines, read in parallel however long a file is.

Whether a line starts inside a quoted field depends on all lines before it. Each
line is therefore judged for both cases: where it would leave the reader, and
whether it would begin a record. Chaining such judgements needs only the last line
that leaves the reader in one place either way, and how often the place changed
since; window functions over blocks of lines give both. One row per block then
carries the state from block to block, so no task reads a whole file.

``parse_valid_files`` reads whole files strictly, by their quotes. ``parse_reviews``
finds the records of review exports by their ids and starts afresh after a bad one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.schemas import RAW_TABLES, export_table
from starloom.session import ensure_checkpoint_dir
from starloom.sources.landing import NULL_TOKENS, export_of, in_export
from starloom.sources.tables import TableStore

BLOCK_LINES = 1 << 16

# Patterns never step back, so that a text of any length is matched in one pass.
QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
FIELD = rf',(?:"{QUOTED_TEXT}"(?=,|\z)|(?!")[^,]*+)'
FIELDS = rf"(?:{FIELD})*+"
OPENED = rf',"{QUOTED_TEXT}'


@dataclass(frozen=True)
class LineRules:
    """What a line does, for a reader outside (0) and inside (1) an unfinished record.

    ``after``: where the reader is at the line's end. ``begins``: whether the line
    begins a record. ``broken``: whether the line cannot be read.
    """

    after: tuple[Column, Column]
    begins: tuple[Column, Column]
    broken: tuple[Column, Column]


def _states_before(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Adds ``before0`` and ``before1``: the state before each row if the first row's is 0 or 1.

    Needs ``after0`` and ``after1``, the state after a row for both states before it.
    """
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    swaps = F.coalesce(F.sum(F.when(F.col("after0") > F.col("after1"), 1).otherwise(0)).over(earlier), F.lit(0))
    settled = F.when(F.col("after0") == F.col("after1"), F.struct(F.col("after0").alias("state"), "swaps"))
    rows = rows.withColumn("swaps", swaps).withColumn("settled", F.last(settled, ignorenulls=True).over(earlier))
    since = F.coalesce(F.col("swaps") - F.col("settled.swaps"), F.col("swaps"))
    return rows.select("*", *[((F.coalesce("settled.state", F.lit(start)) + since) % 2).cast("int").alias(f"before{start}")
                              for start in (0, 1)]).drop("swaps", "settled")


def number_records(lines: DataFrame, rules: LineRules, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Each line with the state before it, its record's number in the file, and the file's faults.

    Adds ``inside`` (the line continues a record), ``open`` (the record goes on after
    it), ``begins``, ``record_no`` (records begun so far), ``file_broken`` (some line of
    the file cannot be read) and ``file_open`` (the file ends inside a record).
    """
    def by_state(state: str, pair: tuple[str, str]) -> Column:
        return F.when(F.col(state) == 0, F.col(pair[0])).otherwise(F.col(pair[1]))

    named = [c.alias(f"{name}{i}") for name in ("after", "begins", "broken") for i, c in enumerate(getattr(rules, name))]
    block = F.floor(F.col("line_no") / block_lines).alias("block")
    judged = _states_before(lines.select("path", "line_no", "line", block, *named), ["path", "block"], "line_no")
    upto = Window.partitionBy("path", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    judged = judged.select("*", *[F.sum(by_state(f"before{i}", ("begins0", "begins1")).cast("long")).over(upto)
                                  .alias(f"count{i}") for i in (0, 1)])
    blocks = judged.groupBy("path", "block").agg(*[
        e for i in (0, 1) for e in (
            F.max_by(by_state(f"before{i}", ("after0", "after1")), "line_no").alias(f"after{i}"),
            F.max(f"count{i}").alias(f"count{i}"),
            F.max(by_state(f"before{i}", ("broken0", "broken1"))).alias(f"broken{i}"))])
    file, earlier = Window.partitionBy("path"), Window.partitionBy("path").orderBy("block")
    blocks = _states_before(blocks, ["path"], "block").select(
        "path", "block", F.col("before0").alias("start"),
        F.coalesce(F.sum(by_state("before0", ("count0", "count1")))
                   .over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.max(by_state("before0", ("broken0", "broken1"))).over(file).alias("file_broken"),
        (F.max_by(by_state("before0", ("after0", "after1")), "block").over(file) == 1).alias("file_open"))
    joined = judged.join(blocks, ["path", "block"]).withColumn("inside", by_state("start", ("before0", "before1")))
    return joined.select(
        "path", "line_no", "line", (F.col("inside") == 1).alias("inside"),
        (by_state("inside", ("after0", "after1")) == 1).alias("open"),
        by_state("inside", ("begins0", "begins1")).alias("begins"),
        (F.col("earlier") + by_state("start", ("count0", "count1"))).alias("record_no"), "file_broken", "file_open")


def _record_text() -> Column:
    """The lines of a record in order, joined by line feeds."""
    return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n")


def split_record(text: Column | str) -> Column:
    """Fields of a well-formed record: quotes around a field removed, doubled ones halved."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), F.lit(0))
    return F.transform(quoted, lambda f: F.when(
        f.startswith(',"'), F.replace(F.substr(f, F.lit(3), F.length(f) - 3), F.lit('""'), F.lit('"')))
        .otherwise(F.substr(f, F.lit(2))))


# --- whole files, strictly -----------------------------------------------------------


def quoted_rules() -> LineRules:
    """Records end with a line unless a quoted field is open; blank lines between them are skipped."""
    first, rest = F.concat(F.lit(","), "line"), F.col("line")
    closes = [first.rlike(rf"^{FIELDS}\z"), rest.rlike(rf'^{QUOTED_TEXT}"{FIELDS}\z')]
    opens = [first.rlike(rf"^{FIELDS}{OPENED}\z"), rest.rlike(rf'^{QUOTED_TEXT}(?:"{FIELDS}{OPENED})?+\z')]
    return LineRules(after=tuple(F.when(o, 1).otherwise(0) for o in opens),
                     begins=(F.col("line") != "", F.lit(False)),
                     broken=tuple(~(c | o) for c, o in zip(closes, opens)))


def parse_valid_files(lines: DataFrame, block_lines: int = BLOCK_LINES) -> tuple[DataFrame, DataFrame]:
    """Records (path, record_no, fields) of the files that are valid throughout, and the other files.

    A file is rejected whole if a record has not as many fields as its export's table
    has columns, a quote never closes, or text follows a closing quote; the second
    result names it and says which (path, reason). An empty field is NULL, other text
    stays as it is. Line 1 of each file is its header. A record's fields are checked
    before any file is accepted, so a count sees the same rows as a full read.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    numbered = number_records(lines.where("line_no > 1"), quoted_rules(), block_lines)
    broken = F.col("file_broken") | F.col("file_open")
    text = (numbered.where(~broken & (F.col("begins") | F.col("inside"))).groupBy("path", "record_no")
            .agg(_record_text().alias("text")))
    widths = F.create_map(*[F.lit(x) for t in RAW_TABLES for x in (t.export, t.width)])
    records = text.select("path", "record_no", F.transform(split_record("text"), lambda f: F.nullif(f, F.lit("")))
                          .alias("fields")).checkpoint()
    expected = F.coalesce(F.try_element_at(widths, export_of("path")), F.lit(-1))
    miscounted = records.where(F.size("fields") != expected).select("path").distinct()
    rejected = miscounted.select("path", F.lit("wrong number of fields").alias("reason")).unionByName(
        numbered.where(broken).select("path", F.when(F.col("file_broken"), "text after a closing quote")
                                      .otherwise("unclosed quote").alias("reason")).distinct())
    return records.join(miscounted, "path", "left_anti"), rejected


def load_valid_files(store: TableStore, lines: DataFrame) -> None:
    """Store valid files' records as ``landing_records`` and the others as ``rejected_files``."""
    records, rejected = parse_valid_files(lines)
    store.replace("landing_records", records)
    store.replace("rejected_files", rejected)


# --- reviews, record by record -------------------------------------------------------

REVIEW_START = r"^ *[0-9a-f]{32} *, *[0-9a-f]{32} *(?:,|\z)"


def review_rules() -> LineRules:
    """A record begins with two ids and runs until its number of quotes is even."""
    starts = F.col("line").rlike(REVIEW_START)
    odd = F.length(F.regexp_replace("line", '[^"]', "")) % 2
    return LineRules(after=(F.when(starts, odd).otherwise(0), F.when(starts, odd).otherwise(1 - odd)),
                     begins=(starts, starts), broken=(F.lit(False), F.lit(False)))


def parse_reviews(lines: DataFrame, block_lines: int = BLOCK_LINES) -> tuple[DataFrame, DataFrame]:
    """Review records with their quoted commas and line breaks, and all lines that belong to none.

    The first result has the path, the number of the record's first line and the
    table's columns; null tokens are NULL, as are fields that a record lacks. A record
    is bad if another begins or the file ends before its quotes are even, if text
    follows a closing quote, or if it has too many fields. The second result holds
    the lines of bad records and those outside any record, each with its reason.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    table = export_table("order_reviews")
    mine = lines.where(in_export(table.export) & (F.col("line_no") > 1))
    numbered = number_records(mine, review_rules(), block_lines)
    outside = numbered.where(~F.col("begins") & ~F.col("inside"))
    inside = numbered.where(F.col("begins") | F.col("inside"))
    # Whether a record is ever complete is known from its last line, before its text is put together.
    complete = (inside.groupBy("path", "record_no").agg(F.max_by("open", "line_no").alias("unfinished")))
    inside = inside.join(complete, ["path", "record_no"])
    texts = (inside.where(~F.col("unfinished")).groupBy("path", "record_no")
             .agg(F.min("line_no").alias("line_no"), F.max("line_no").alias("last_line"), _record_text().alias("text")))
    well_formed = F.concat(F.lit(","), "text").rlike(rf"^{FIELDS}\z")
    records = texts.select("path", "line_no", "last_line", "text", F.when(well_formed, split_record("text")).alias("fields"))
    records = records.withColumn("good", F.coalesce(F.size("fields") <= table.width, F.lit(False))).checkpoint()
    value = [F.get("fields", F.lit(i)) for i in range(table.width)]
    good = records.where("good").select(
        "path", "line_no", *[F.when(~v.isin(*NULL_TOKENS), v).alias(c) for v, c in zip(value, table.columns)])
    bad_lines = records.where("not good").select("path", F.posexplode(F.split("text", "\n")).alias("i", "line"), "line_no")
    left = [
        outside.select("path", "line_no", "line", F.lit("outside any record").alias("reason")),
        inside.where("unfinished").select("path", "line_no", "line", F.lit("unfinished record").alias("reason")),
        bad_lines.select("path", (F.col("line_no") + F.col("i")).alias("line_no"), "line",
                         F.lit("malformed record").alias("reason"))]
    return good, left[0].unionByName(left[1]).unionByName(left[2])


def recover_reviews(store: TableStore, lines: DataFrame) -> None:
    """Store whole reviews as ``recovered_reviews`` and all other lines as ``unread_review_lines``."""
    reviews, unread = parse_reviews(lines)
    store.replace("recovered_reviews", reviews)
    store.replace("unread_review_lines", unread)
