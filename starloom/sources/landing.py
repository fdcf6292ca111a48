"""Landing CSV exports: reading, quote-blind cleaning and per-column normalization.

A landing export is a directory ``.../<export>/`` of CSV files, each with a
header line. The cleaner is deliberately quote-blind, as the exports it was
built for are: every comma splits and every line break ends a record.

* ``read_landing_lines`` turns files into ``(path, line_no, line)`` rows with
  exact 1-based line numbers, without sending a file through one task: each
  split counts its lines, a prefix sum over splits gives each split's offset.
* ``clean_lines`` drops blank and over-long lines, pads short ones with NULL
  and turns the 19 null tokens into NULL.
* ``line_report`` counts per file the lines dropped, padded and kept.
* ``normalize_columns`` infers one type per column of an export (integer,
  float, boolean or text) and rewrites each value in that type's canonical text.

All of it is built-in column expressions and aggregations; the per-file header
widths and the per-column type decisions are tiny tables joined back by
broadcast after a size check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.joins import broadcast_if_small

# Text that the cleaner reads as NULL; matched exactly (case-sensitive, untrimmed).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Value shapes used to infer a column's type. Numbers may stand between spaces
# (the pattern for white space matches exactly SPACES), which their canonical text drops.
SPACES = " \t\n\v\f\r"
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*\z"
FLOAT_TEXT = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*\z"
BOOLEAN_TEXT = ("true", "false")

LINE_COLUMNS = "path string, line_no bigint, line string"


def export_of(path: Column | str) -> Column:
    """The export name of a landing file: the name of its parent directory."""
    p = F.col(path) if isinstance(path, str) else path
    return F.element_at(F.split(p, "/"), -2)


def in_export(export: str) -> Column:
    """Whether ``path`` lies in the export's folder.

    The plain text search repeats the exact test in a form that the Parquet reader
    can hold against a row group's paths, so other exports' row groups are not read.
    """
    return F.col("path").contains(f"/{export}/") & (export_of("path") == export)


# --- reading files ---------------------------------------------------------------


def read_landing_lines(spark: SparkSession, root: str, export: str | None = None) -> DataFrame:
    """Every line of every CSV file under ``root``, as (path, line_no, line).

    With ``export`` only the files in that export's folder are listed and read.
    ``path`` is relative to the parent of ``root`` (so it starts with root's
    own name) and lines are numbered from 1 per file. A UTF-8 byte-order mark
    at the start of a file is not part of its first line (the line reader
    skips it).
    """
    text = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
            .text(f"{root.rstrip('/')}/{export}" if export else root)
            .select(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("block"),
                    F.col("value").alias("line")))
    return number_lines(text, relative_path(F.col("file"), root))


def number_lines(text: DataFrame, path: Column) -> DataFrame:
    """Number the lines of (file, block, line) rows from 1 per file.

    A file may be split across tasks. Rows of one split arrive in order, so a
    split-local position plus the number of lines in the file's earlier
    splits gives the exact line number; only one row per split is aggregated
    and joined back, never a whole file.
    """
    text = text.withColumn("seq", F.monotonically_increasing_id())
    blocks = text.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"),
                                                F.min("seq").alias("first_seq"))
    # Offsets over the splits of one file: one row per split, so the window is small.
    offsets = blocks.select(
        "file", "block", "first_seq",
        (F.sum("n").over(Window.partitionBy("file").orderBy("block")
                         .rowsBetween(Window.unboundedPreceding, -1))).alias("before"))
    numbered = text.join(broadcast_if_small(offsets), ["file", "block"])
    return numbered.select(
        path.alias("path"),
        (F.coalesce(F.col("before"), F.lit(0)) + F.col("seq") - F.col("first_seq") + 1)
        .cast("bigint").alias("line_no"),
        "line")


def relative_path(file_uri: Column, root: str) -> Column:
    """A file's path relative to the parent of ``root`` (so it starts with root's name)."""
    path = F.url_decode(F.replace(F.regexp_replace(file_uri, r"^file:(//)?", ""), F.lit("+"), F.lit("%2B")))
    root = root.rstrip("/")
    root = root[len("file:"):] if root.startswith("file:") else root
    parent = root.rsplit("/", 1)[0] if "/" in root else ""
    if not parent:
        return path
    return F.regexp_replace(path, "^" + _regex_escape(parent) + "/", "")


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)


# --- cleaning ----------------------------------------------------------------------


def header_widths(lines: DataFrame) -> DataFrame:
    """One row per file: its header's field count (commas + 1), quotes ignored."""
    return (lines.where(F.col("line_no") == 1)
            .groupBy("path")
            .agg(F.max(F.size(F.split("line", ",", -1))).alias("width")))


def _with_width(lines: DataFrame) -> DataFrame:
    widths = broadcast_if_small(header_widths(lines))
    return lines.join(widths, "path", "inner")


def _null_tokens(x: Column) -> Column:
    return F.when(~x.isin(*NULL_TOKENS), x)


def clean_lines(lines: DataFrame, width: int | dict[str, int] | None = None) -> DataFrame:
    """Split data lines into exactly ``width`` fields, as the quote-blind cleaner does.

    Input: (path, line_no, line). Output: (path, line_no, fields), one row per
    kept data line; repeated lines stay repeated rows. Without ``width`` each
    file's own header decides its width. For exports already checked against
    their schemas, ``width`` gives it directly (one width, or one per export)
    and no header lookup is needed.
    """
    if width is None:
        base, width_col = _with_width(lines), F.col("width")
    elif isinstance(width, dict):
        base, width_col = lines, None
        for export, w in width.items():
            branch = export_of("path") == export
            width_col = F.when(branch, F.lit(w)) if width_col is None else width_col.when(branch, F.lit(w))
    else:
        base, width_col = lines, F.lit(width)
    data = (base.where((F.col("line_no") > 1) & (F.col("line") != ""))
            .select("path", "line_no", width_col.alias("width"), F.split("line", ",", -1).alias("parts"))
            .where(F.size("parts") <= F.col("width")))
    if isinstance(width, int):
        fields = F.array(*[_null_tokens(F.get(F.col("parts"), i)) for i in range(width)])
    else:
        fields = F.transform(F.sequence(F.lit(0), F.col("width") - 1),
                             lambda i: _null_tokens(F.get(F.col("parts"), i)))
    return data.select("path", "line_no", fields.alias("fields"))


def line_report(lines: DataFrame) -> DataFrame:
    """Per file: all lines, blank, too long, padded and kept data lines."""
    parts = F.size(F.split("line", ",", -1))
    data = F.col("line_no") > 1
    blank = F.col("line") == ""
    too_long = data & ~blank & (parts > F.col("width"))
    padded = data & ~blank & (parts < F.col("width"))
    counts = (_with_width(lines).groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(blank, 1)).alias("blank"),
        F.count(F.when(too_long, 1)).alias("too_long"),
        F.count(F.when(padded, 1)).alias("padded"),
        F.count(F.when(data & ~blank & ~too_long, 1)).alias("kept")))
    return counts.select(
        "path", export_of("path").alias("export"),
        *[F.col(c).cast("bigint").alias(c) for c in ("lines", "blank", "too_long", "padded", "kept")])


# --- per-column type inference and canonical text ----------------------------------


def column_kinds(cleaned: DataFrame) -> DataFrame:
    """One row per export and column position: the inferred kind of that column.

    Kinds: ``int`` (all integers, no NULL), ``float`` (all numbers, or integers
    with a NULL), ``bool`` (all true/false in any case), ``text`` otherwise.
    One aggregation with map-side combine; each export contributes ``width``
    rows to the result.
    """
    cells = cleaned.select(export_of("path").alias("export"),
                           F.posexplode("fields").alias("pos", "v"))
    v = F.col("v")
    stats = cells.groupBy("export", "pos").agg(
        F.count(F.when(v.isNull(), 1)).alias("nulls"),
        F.count(v).alias("values"),
        F.count(F.when(v.rlike(INTEGER_TEXT), 1)).alias("ints"),
        F.count(F.when(v.rlike(FLOAT_TEXT), 1)).alias("floats"),
        F.count(F.when(F.lower(v).isin(*BOOLEAN_TEXT), 1)).alias("bools"))
    kind = (F.when((F.col("ints") == F.col("values")) & (F.col("nulls") == 0), "int")
            .when(F.col("floats") == F.col("values"), "float")
            .when(F.col("bools") == F.col("values"), "bool")
            .otherwise("text"))
    return stats.select("export", "pos", kind.alias("kind"))


def float_text(x: Column) -> Column:
    """Python-style float text: shortest round-trip digits, always with a point.

    Plain digits for decimal exponents -4..15 (``58.9``, ``3.0``, ``0.0001``),
    scientific form otherwise (``1e-05``, ``1.5e+16``). Spark prints a double
    with its shortest digits, plainly for magnitudes 1e-3 to 1e7 and as
    ``d.dddE<n>`` beyond. Exponent forms inside the plain range are expanded
    exactly through ``decimal(38,20)``; the others are re-spelt.
    """
    java = F.btrim(x, F.lit(SPACES)).try_cast("double").cast("string")
    exp = F.substring_index(java, "E", -1).try_cast("int")
    expanded = F.regexp_replace(java.try_cast("decimal(38,20)").cast("string"), "0+$", "")
    plain = F.regexp_replace(expanded, r"\.$", ".0")
    sci = F.regexp_replace(F.regexp_replace(F.regexp_replace(
        F.regexp_replace(java, r"\.0E", "E"), r"E([0-9])", "E+$1"), r"E([+-])([0-9])$", "E$10$2"), "E", "e")
    return (F.when(~java.contains("E"), java)
            .when((exp >= -4) & (exp < 16), plain)
            .otherwise(sci))


def int_text(x: Column) -> Column:
    """Canonical integer text: ``01037`` -> ``1037``, ``+5`` -> ``5``."""
    digits = F.regexp_replace(F.btrim(x, F.lit(SPACES)), r"^([+-]?)0*([0-9]+)$", "$1$2")
    return F.when(digits.rlike("^[+-]?0$"), "0").otherwise(F.regexp_replace(digits, r"^\+", ""))


def bool_text(x: Column) -> Column:
    return F.when(F.lower(x) == "true", "True").when(F.lower(x) == "false", "False")


def export_kinds(cleaned: DataFrame) -> dict[str, list[str]]:
    """Inferred kind of every column, per export: {export: [kind by position]}.

    One small aggregation; its result has one row per export column and is
    the only data that reaches the driver.
    """
    kinds: dict[str, dict[int, str]] = {}
    for row in column_kinds(cleaned).collect():
        kinds.setdefault(row["export"], {})[row["pos"]] = row["kind"]
    return {e: [k[i] for i in range(len(k))] for e, k in kinds.items()}


def render_fields(kinds: list[str], fields: Column | str = "fields") -> list[Column]:
    """Each field of a cleaned row rendered in its column's canonical text."""
    f = F.col(fields) if isinstance(fields, str) else fields
    renderers = {"int": int_text, "float": float_text, "bool": bool_text, "text": lambda x: x}
    return [renderers[kind](F.get(f, i)) for i, kind in enumerate(kinds)]


def normalize_columns(cleaned: DataFrame, kinds: dict[str, list[str]] | None = None) -> DataFrame:
    """Rewrite every field in the canonical text of its column's inferred kind.

    Input and output: (path, line_no, fields). Columns are judged per export
    (all files of one landing directory together). The kinds are decided
    first, so each column gets one fixed expression; each export is a branch of
    its own, whose code stays small enough to compile and whose scan skips the
    others.
    """
    kinds = export_kinds(cleaned) if kinds is None else kinds
    exports = [cleaned.where(in_export(name))
               .select("path", "line_no", F.array(*render_fields(export_kind)).alias("fields"))
               for name, export_kind in kinds.items()]
    return reduce(DataFrame.unionAll, exports) if exports else cleaned


# --- reference SQL (DuckDB) over a ``landing_lines`` view -----------------------

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)

CLEAN_LANDING_FILE_SQL = f"""with widths as (
  select path, max(len(string_split(line, ','))) as width
  from landing_lines where line_no = 1 group by path
), data as (
  select l.path, l.line_no, string_split(l.line, ',') as parts, w.width
  from landing_lines l join widths w on l.path = w.path
  where l.line_no > 1 and l.line <> ''
)
select path, line_no,
       list_transform(range(width),
                      lambda i: case when parts[i + 1] in ({_TOKENS_SQL}) then null
                                     else parts[i + 1] end) as fields
from data
where len(parts) <= width"""

CSV_INFER_NORMALIZE_SQL = f"""with cleaned as (
{CLEAN_LANDING_FILE_SQL}
), cells as (
  select path, line_no, string_split(path, '/')[-2] as export,
         unnest(range(len(fields))) as pos, unnest(fields) as v
  from cleaned
), kinds as (
  select export, pos,
         case when count(*) filter (where regexp_full_match(v, '\\s*[+-]?[0-9]+\\s*')) = count(v)
                   and count(*) filter (where v is null) = 0 then 'int'
              when count(*) filter (where regexp_full_match(
                   v, '\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*')) = count(v)
                   then 'float'
              when count(*) filter (where lower(v) in ('true', 'false')) = count(v) then 'bool'
              else 'text' end as kind
  from cells group by export, pos
), rendered as (
  select c.path, c.line_no, c.pos,
         case when c.v is null then null
              when k.kind = 'int' then cast(cast(trim(c.v, ' \t\n\v\f\r') as decimal(38, 0)) as varchar)
              when k.kind = 'float' then cast(cast(trim(c.v, ' \t\n\v\f\r') as double) as varchar)
              when k.kind = 'bool' then case when lower(c.v) = 'true' then 'True' else 'False' end
              else c.v end as v
  from cells c join kinds k on c.export = k.export and c.pos = k.pos
)
select path, line_no, list(v order by pos) as fields
from rendered group by path, line_no"""

LANDING_BAD_LINE_REPORT_SQL = """with widths as (
  select path, max(len(string_split(line, ','))) as width
  from landing_lines where line_no = 1 group by path
), lines as (
  select l.path, l.line_no, l.line, len(string_split(l.line, ',')) as parts, w.width
  from landing_lines l join widths w on l.path = w.path
)
select path, string_split(path, '/')[-2] as export,
       count(*) as lines,
       count(*) filter (where line = '') as blank,
       count(*) filter (where line_no > 1 and line <> '' and parts > width) as too_long,
       count(*) filter (where line_no > 1 and line <> '' and parts < width) as padded,
       count(*) filter (where line_no > 1 and line <> '' and parts <= width) as kept
from lines group by path"""
