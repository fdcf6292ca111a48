"""Keys and word arithmetic that several text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.hashing import SubstringHasher

NO_ID = -(1 << 62)  # stands in for a missing id in keys
KEY = ["doc_id", "salt"]


def id_key(column: str = "doc_id") -> Column:
    return F.coalesce(F.col(column).cast("bigint"), F.lit(NO_ID))


def text_key(column: str = "text") -> Column:
    """Tells texts apart; 64 bits, so that different texts of a large table do not meet."""
    return F.xxhash64(column)


def in_small_batches(documents: DataFrame) -> DataFrame:
    """``documents`` unchanged, whose rows now reach Python a thousand at a time.

    Spark sends ten times as many by default, which for long texts fills the memory
    of both processes.
    """
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return documents


def keyed_texts(documents: DataFrame) -> DataFrame:
    """``doc_id``, a hash of the text that tells rows with equal ids apart, and the text.

    Rows without an id share one stand-in id; the hash keeps them apart.
    """
    documents = in_small_batches(documents)
    return documents.select(id_key().alias("doc_id"), text_key().alias("salt"), "text")


def utf8(text) -> bytes:
    """The text's UTF-8 bytes; nothing for a null."""
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""


def shingle_hashes(data: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, A-Z read as a-z.

    Words are separated by ASCII white space. A text with fewer words is one
    shingle; a text without any has none.
    """
    found = data.lower().split()
    if not found:
        return np.empty(0, np.uint64)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    size = min(words, len(found))
    hasher = SubstringHasher(b" ".join(found))
    return np.unique(hasher.spans((ends - lengths)[:len(found) - size + 1], ends[size - 1:]))


def slices(batches: Iterator[pd.DataFrame], rows: int = 256) -> Iterator[pd.DataFrame]:
    """The same rows in small frames, so that what is derived from a frame stays small."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.iloc[first:first + rows]


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Rows that arrive sorted by ``keys``, in frames that never cut a group in two."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1)
        if not last.all():
            yield batch[~last]
        held = batch[last]
    if held is not None:
        yield held


def from_each_text(documents: DataFrame, function: Callable[[bytes], tuple], columns: str,
                   types: list[pa.DataType]) -> DataFrame:
    """``doc_id`` and the values that ``function`` gives for each text's UTF-8 bytes.

    ``columns`` declares the values for Spark and ``types`` for Arrow. A null text
    counts as empty. Ids of any type, missing and repeated ones too, stay as they
    are; other columns are not read.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                values = zip(*(function(text or b"") for text in part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(v, t) for v, t in zip(values, types))], names)

    schema = f"doc_id {id_type}, {columns}"
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    names = ["doc_id", *(c.split()[0] for c in columns.split(", "))]
    return rows.mapInArrow(run, schema)
