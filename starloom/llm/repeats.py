"""Removing passages that repeat anywhere in the corpus.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts
somewhere else, in the same document or another. Finding these strings is a
suffix sort that stops at ``LENGTH`` bytes, done most significant digit first:
suffixes that already differ in a leading digit are never compared further,
and suffixes still equal after the last digit are exactly the repeated strings.

Sorting every byte position would move many times the corpus, so a group of
neighbouring suffixes travels as one row. Each window of ``LENGTH`` bytes names
an anchor inside it: the leftmost smallest hash of a short string among its
first ``SPREAD`` positions. The choice depends on the window's bytes alone, so
equal windows name equal anchors at equal distances. The digits are then

1. the *core*, the bytes that all windows of an anchor share: an anchor whose
   core is unique has no repeated window;
2. the *span*, the bytes that any of its windows covers: two equal spans repeat
   every window in them;
3. single windows, only where a core repeats with different spans, which is
   where a repeated passage begins or ends.

Keys that many rows share (a passage in a third of all documents) are counted
with partial aggregation and joined back with splittable joins; windows under a
very frequent core are counted the same way instead of meeting in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.hashing import SubstringHasher
from starloom.llm.storage import stored
from starloom.llm.texts import KEY, id_key, keyed_texts, slices, text_key, utf8, whole_groups
from starloom.sources.parquet import read_table

LENGTH = 200       # bytes of a string that counts as repeated
SPREAD = 100       # window positions that compete for an anchor
GRAM = 24          # bytes hashed to choose the anchor
HOT_SPANS = 5_000  # distinct spans under one core beyond which windows are counted by key
_LOW = np.uint64(0xFFFFFFFF)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    step, n = 1, len(values) - width + 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:n], values[width - step:width - step + n])


def anchor_of_windows(hasher: SubstringHasher) -> np.ndarray:
    """For every start of a ``LENGTH``-byte window, the position of its anchor."""
    n = hasher.size - LENGTH + 1
    if n <= 0:
        return np.empty(0, np.int64)
    places = np.arange(n + SPREAD - 1, dtype=np.uint64)
    keys = (hasher.windows(GRAM)[:len(places)] & ~_LOW) | places
    return (_sliding_min(keys, SPREAD) & _LOW).astype(np.int64)


def _span_bounds(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.maximum(at - SPREAD + 1, 0), np.minimum(at + LENGTH, size)


def _find_anchors(only_cores: bool):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            found = []
            for row, text in enumerate(batch["text"]):
                hasher = SubstringHasher(utf8(text))
                at = np.unique(anchor_of_windows(hasher))
                if len(at):
                    core = hasher.spans(at, at + LENGTH - SPREAD + 1)
                    if only_cores:
                        found.append((core,))
                        continue
                    start, end = _span_bounds(at, hasher.size)
                    span = hasher.spans(start, end) + (at - start).astype(np.uint64)
                    found.append((core, span, at, np.full(len(at), row), end - at))
            if found:
                core, *more = (np.concatenate(x) for x in zip(*found))
                out = {"core": core.view(np.int64)}
                if more:
                    span, at, row, reach = more
                    out |= {"doc_id": batch["doc_id"].to_numpy()[row], "salt": batch["salt"].to_numpy()[row],
                            "at": at, "reach": reach, "span": span.view(np.int64)}
                yield pd.DataFrame(out)
    return find


def _windows_of(context: bytes, at: int, first: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of windows ``low..high`` from bytes that begin at ``first``."""
    starts = np.arange(low, high + 1)
    hasher = SubstringHasher(context)
    return starts, hasher.spans(starts - first, starts - first + LENGTH).view(np.int64)


def _open_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per open anchor: the bytes of its span and the windows that name it."""
    for batch in slices(batches):
        rows = []
        for doc_id, salt, text, opens in zip(*(batch[c] for c in ("doc_id", "salt", "text", "opens"))):
            data = utf8(text)
            anchors = anchor_of_windows(SubstringHasher(data))
            for item in opens:
                at = item["at"]
                low, high = np.searchsorted(anchors, at), np.searchsorted(anchors, at, "right") - 1
                rows.append((doc_id, salt, item["core"], at, int(low), int(high), data[low:high + LENGTH]))
        yield pd.DataFrame(rows, columns=["doc_id", "salt", "core", "at", "low", "high", "context"])


def _repeated_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ranges of repeated windows among rows that arrive sorted by core."""
    for rows in whole_groups(batches, ["core"]):
        yield _resolve(rows)


def _resolve(rows: pd.DataFrame) -> pd.DataFrame:
    found = [_windows_of(*x) for x in zip(rows["context"], rows["at"], rows["low"], rows["low"], rows["high"])]
    owner = np.repeat(np.arange(len(rows)), [len(x[0]) for x in found])
    starts, hashes = (np.concatenate([x[i] for x in found]) for i in (0, 1))
    _, group, sizes = np.unique(hashes, return_inverse=True, return_counts=True)
    keep = sizes[group] > 1
    return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[owner[keep]], "salt": rows["salt"].to_numpy()[owner[keep]],
                         "start": starts[keep], "end": starts[keep] + LENGTH})


def _exploded_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in slices(batches):
        found = [_windows_of(*x) for x in zip(rows["context"], rows["at"], rows["low"], rows["low"], rows["high"])]
        if found:
            owner = np.repeat(np.arange(len(rows)), [len(x[0]) for x in found])
            yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[owner], "salt": rows["salt"].to_numpy()[owner],
                                "start": np.concatenate([x[0] for x in found]),
                                "hash": np.concatenate([x[1] for x in found])})


def repeated_ranges(texts: DataFrame, hot_spans: int = HOT_SPANS) -> DataFrame:
    """Byte ranges (``start``, ``end``) of repeated strings, per ``doc_id`` and ``salt``.

    Ranges may overlap. ``texts`` comes from ``texts.keyed_texts``.
    """
    cores = (texts.mapInPandas(_find_anchors(True), "core long")
             .groupBy("core").count().where("count > 1").select("core"))
    anchors = texts.mapInPandas(_find_anchors(False),
                                "doc_id long, salt long, at int, reach short, core long, span long")
    alive = stored(anchors.join(cores, "core", "left_semi"), "repeat-anchors")
    spans = alive.groupBy("core", "span").agg(F.count(F.lit(1)).alias("n"),
                                              F.min(F.struct("doc_id", "salt", "at")).alias("one"))
    spans = stored(spans, "repeat-spans")
    whole = (alive.join(spans.where("n > 1").select("core", "span"), ["core", "span"], "left_semi")
             .select(*KEY, F.greatest(F.col("at") - (SPREAD - 1), F.lit(0)).alias("start"),
                     (F.col("at") + F.col("reach")).alias("end")))
    mixed = (spans.groupBy("core").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"))
             .where("kinds > 1 and least = 1"))
    opens = spans.join(mixed, "core").select("core", "kinds", "one.*")

    def contexts(rows: DataFrame) -> DataFrame:
        per_text = rows.groupBy(*KEY).agg(F.collect_list(F.struct("core", "at")).alias("opens"))
        return texts.join(per_text, KEY).mapInPandas(
            _open_contexts, "doc_id long, salt long, core long, at int, low int, high int, context binary")

    ranges = "doc_id long, salt long, start int, end int"
    edges = (contexts(opens.where(F.col("kinds") <= hot_spans))
             .repartition("core").sortWithinPartitions("core").mapInPandas(_repeated_windows, ranges))
    windows = (contexts(opens.where(F.col("kinds") > hot_spans))
               .mapInPandas(_exploded_windows, "doc_id long, salt long, start int, hash long"))
    often = windows.groupBy("hash").count().where("count > 1").select("hash")
    hot = windows.join(often, "hash", "left_semi").select(*KEY, "start", (F.col("start") + LENGTH).alias("end"))
    return whole.unionByName(edges).unionByName(hot)


def _runs(ranges, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs that packed ``ranges`` cover."""
    if ranges is None or not len(ranges):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    packed = np.asarray(ranges, np.int64)
    steps = np.bincount(packed >> 32, minlength=size + 1) - np.bincount(packed & 0xFFFFFFFF, minlength=size + 1)
    edge = np.diff((np.cumsum(steps) > 0).astype(np.int8), prepend=0)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    rows = []
    for text, spans in zip(texts, ranges):
        data = utf8(text)
        starts, ends = _runs(spans, len(data))
        kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)])) if len(starts) else data
        rows.append((len(data), int((ends - starts).sum()), len(starts), hashlib.sha256(kept).hexdigest(),
                     kept.decode("utf-8", "ignore") if len(starts) else text))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Every row of ``documents``, with a struct ``kept`` about its text without repeated strings.

    ``kept`` holds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept_sha256`` (of the remaining bytes) and ``kept_text`` (those
    bytes as text, without characters that were cut through). A null text counts
    as empty and stays null; a text shorter than ``LENGTH`` bytes loses nothing;
    every one of several equal texts loses what they share.
    """
    ranges = (repeated_ranges(keyed_texts(documents)).groupBy(*KEY)
              .agg(F.collect_list(F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")).alias("ranges"))
              .select(F.col("doc_id").alias("_key"), F.col("salt").alias("_salt"), "ranges"))
    cut = F.pandas_udf(_cut, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
    cut = cut.asNondeterministic()  # else a filter on ``kept`` cuts every text a second time, in Python workers of its own
    joined = documents.join(ranges, (id_key() == F.col("_key")) & (text_key() == F.col("_salt")), "left")
    return joined.select(*[documents[c] for c in documents.columns], cut("text", "ranges").alias("kept"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, removed bytes, removed runs and the hash of the rest."""
    found = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "kept.n_bytes", "kept.n_removed", "kept.n_spans", "kept.kept_sha256")
