"""Runs of words that repeat with a period, and texts with such runs collapsed.

A run is a stretch of words in which every word equals the one ``period`` words on,
that no neighbouring word extends. Runs are found scale by scale. At block size b,
every aligned block is held against the words up to 2b - 1 places on: the squared
differences between the block and all places of that window are sums of products,
so one exact number-theoretic transform gives them at once. Where the sum is zero
the block occurs again, and the distance is a period, which is then extended to both
sides word by word. A run of three periods or more holds an aligned block of a fitting
scale together with its next occurrence, so none is missed.

Blocks with a word that does not come again inside the window cannot recur and are
left out of the transforms; in ordinary prose that is nearly all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.texts import from_each_text

LEAST_WORDS = 24
LEAST_PERIODS = 3  # the scales below miss runs of fewer periods

PRIME, GENERATOR = 15 * 2**27 + 1, 31  # room for transforms of 2**27 words


def transform(rows: np.ndarray, root: int) -> np.ndarray:
    """The number-theoretic transform of each row; ``root`` has the row length as its order."""
    count, size = rows.shape
    half, done = size // 2, 1
    while half:
        powers = np.ones(half, np.uint64)
        step, known = pow(root, done, PRIME), 1
        while known < half:  # doubles the known powers each time
            powers[known:2 * known] = powers[:known] * np.uint64(pow(step, known, PRIME)) % PRIME
            known *= 2
        first, second = rows.reshape(count, 2, half, done).swapaxes(0, 1)
        rows = np.stack([(first + second) % PRIME, (first + PRIME - second) % PRIME * powers[:, None] % PRIME], axis=2)
        rows = rows.reshape(count, size)
        half, done = half // 2, done * 2
    return rows


def block_recurrences(ids: np.ndarray, starts: np.ndarray, size: int, nearest: int, furthest: int):
    """Pairs (distance, start) at which the block of ``size`` words at ``start`` occurs again.

    Exact modulo the prime: no recurrence is missed, and the caller's comparison of
    words refutes a sum that is a multiple of the prime by chance.
    """
    width = 1 << (furthest - nearest + size - 1).bit_length()
    padded = np.concatenate([ids, np.full(furthest + width + size, ids.max() + 1, np.uint64)])
    blocks = np.zeros((len(starts), width), np.uint64)
    blocks[:, :size] = padded[starts[:, None] + np.arange(size)]
    windows = padded[starts[:, None] + nearest + np.arange(width)]
    root = pow(GENERATOR, (PRIME - 1) // width, PRIME)
    inverse = pow(root, -1, PRIME)
    products = transform(transform(blocks, inverse) * transform(windows, root) % PRIME, inverse)
    products = products * np.uint64(pow(width, -1, PRIME)) % PRIME
    places = furthest - nearest + 1
    squares = np.zeros((len(starts), width + 1), np.uint64)
    np.cumsum(windows * windows % PRIME, axis=1, out=squares[:, 1:])
    squares = squares[:, size:size + places] - squares[:, :places]
    own = (blocks * blocks % PRIME).sum(axis=1, dtype=np.uint64)[:, None]
    place, row = np.nonzero(((own + squares + 2 * (PRIME - products[:, :places])) % PRIME == 0).T)
    return place + nearest, starts[row]


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items of two arrays agree."""
    size, at, step = min(len(a), len(b)), 0, 64
    while at < size:
        stop = min(at + step, size)
        differ = np.flatnonzero(a[at:stop] != b[at:stop])
        if len(differ):
            return at + int(differ[0])
        at, step = stop, step * 2
    return size


def periodic_runs(ids: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs (start, length, smallest period) of ``least`` words and three periods or more.

    ``ids`` numbers equal words alike. Sorted by start, then period.
    """
    n = len(ids)
    if n < max(least, LEAST_PERIODS):
        return []
    ids = ids.astype(np.uint64)
    order = np.argsort(ids, kind="stable")
    gaps = np.full(n, n)  # distance to the next equal word
    same = ids[order[1:]] == ids[order[:-1]]
    gaps[order[:-1][same]] = np.diff(order)[same]
    runs = []
    reach = np.zeros(n, np.int64)  # end of the longest known stretch of a short period at each word
    size = 1 << ((least + 2) // 3).bit_length() - 1
    nearest = 1
    while nearest * LEAST_PERIODS <= n:
        furthest, later = 2 * size - 1, []
        starts = np.arange(0, n - size, size)
        starts = starts[(np.maximum.reduceat(gaps[:starts[-1] + size], starts) <= furthest)
                        & (reach[starts] < np.minimum(starts + furthest + size, n))] if len(starts) else starts
        if len(starts):
            distances, places = block_recurrences(ids, starts, size, nearest, furthest)
            for period in np.unique(distances).tolist():
                waiting = places[distances == period]
                while len(waiting):
                    at = int(waiting[0])
                    if reach[at] >= at + period + size:  # a multiple of a known period
                        waiting = waiting[1:][reach[waiting[1:]] < waiting[1:] + period + size]
                        continue
                    end = at + period + common_length(ids[at:], ids[at + period:])
                    start = at - common_length(ids[:at][::-1], ids[:at + period][::-1])
                    waiting = waiting[1:][waiting[1:] + period + size > end]
                    if end - start >= max(least, LEAST_PERIODS * period):
                        runs.append((start, end - start, period))
                    later.append((start, end))
                    if period <= size:
                        reach[start:end] = np.maximum(reach[start:end], end)
        for start, end in later:
            reach[start:end] = np.maximum(reach[start:end], end)
        nearest = size = 2 * size
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapsed(text: bytes) -> tuple[int, list[dict], str]:
    """The text's number of words, its runs, and its words without all but a run's first period."""
    words = text.split()
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    runs = periodic_runs(ids)
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return len(ids), [{"start": s, "length": n, "period": p} for s, n, p in runs], b" ".join(words)


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` (start, length, period) and ``collapsed``, for every row.

    ``runs`` are the stretches of at least 24 words and three periods, by start and
    period; ``collapsed`` is the text's words joined by single spaces, of each run only
    the first period. Words are separated by ASCII white space. Texts are read whole,
    however long. A null text or one without words has no runs and collapses to an
    empty text; repeated rows and rows without an id each give their own row; an empty
    table gives an empty one. Columns other than ``doc_id`` and ``text`` are not read,
    so their names do not matter. One pass without a shuffle.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    return from_each_text(
        documents, collapsed,
        "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed binary",
        [pa.int64(), pa.list_(run), pa.binary()]).withColumn("collapsed", F.col("collapsed").cast("string"))


def run_summary(documents: DataFrame) -> DataFrame:
    """For every row its number of runs, the run with most periods, and digests of runs and collapsed text.

    Of runs with equally many periods the first counts, then that of the shortest
    period. A text without runs has nulls for it.
    """
    found = collapse_runs(documents)
    top = F.reduce(F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))), F.get("runs", F.lit(0)),
                   lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run)
                   .otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("top", top)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
                    F.expr("1000 * top.length div top.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
