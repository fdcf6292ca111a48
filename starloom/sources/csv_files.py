"""Cleaned CSV: binding fields to a declared schema, writing and loading files.

The writer produces standard CSV: a header of the declared column names, NULL
as an empty field, a field holding a comma, double quote, CR or LF wrapped in
double quotes with inner quotes doubled, everything else written as is (no
trimming, no backslash escapes). The loader reads such files back under the
declared all-string schema by position, skipping each file's first line, and
fails the load on any line with a wrong field count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schemas import RawTable
from starloom.sources.landing import export_of, read_landing_lines

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "comment": "\u0001",  # else a first field that starts with # is quoted
}

READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def fields_to_table(rows: DataFrame, table: RawTable) -> DataFrame:
    """Bind the ``fields`` array of cleaned rows to the table's columns by position."""
    return rows.select(*[F.get(F.col("fields"), i).alias(c) for i, c in enumerate(table.columns)])


def write_clean_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as cleaned CSV files under ``folder``, replacing earlier files."""
    df.write.options(**WRITE_OPTIONS).mode("overwrite").csv(folder)


def load_clean_csv(spark: SparkSession, folder: str, table: RawTable) -> DataFrame:
    """Cleaned CSV under ``folder`` read by position under the table's string schema.

    A line with a wrong field count fails the load however the result is used:
    every line is parsed in full, also for a count or a single column.
    """
    rows = spark.read.schema(table.schema).options(**READ_OPTIONS).csv(folder)
    return rows.where(F.hash(*rows.columns) % 2 < 2)  # always true, and needs every column


def written_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines of the CSV files under ``folder`` (headers excluded), with their export.

    ``folder`` holds one sub-folder per export; ``export`` is that sub-folder's name.
    """
    lines = read_landing_lines(spark, folder)
    return (lines.where(F.col("line_no") > 1)
            .select(export_of("path").alias("export"), "line"))
