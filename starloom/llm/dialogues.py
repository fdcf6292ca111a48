"""Repair of conversations whose turns are blank, repeated, cut off or in the wrong roles.

A sound conversation is an optional system turn, then user and assistant in turn,
or nothing at all. Rows may be kept, given another role, deleted, or turns without
text inserted, each at a price; a blank or repeated row must go, and a row that
breaks off costs extra if it stays. The cheapest edits come from aligning the rows
with the alternating role string of every length that may pay: a Wagner-Fischer
table, filled from the end so that all lengths share it, within the diagonals that
the cost of a quick repair leaves open (Ukkonen's band). Of equally cheap edits the
audits, one letter per edit, are compared, and the alphabetically least wins.

Edits are D (delete), I (insert), K (keep) and R (give another role).
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.llm.storage import stored

REROLE, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5
SPACE = " \t\n\v\f\r"
NEVER = 1 << 40  # a price that no repair reaches


def quick_repair_cost(codes: str) -> int:
    """The cheaper of two plain repairs: delete every row that does not fit, or change its role."""
    costs = []
    for delete_misfits in (True, False):
        cost, system, pairs = 0, False, 0
        for code in codes:
            if code == "-" or code.isupper():
                cost += DELETE
            elif code == "s" and not system and not pairs:
                system = True
            elif code == "ua"[pairs % 2]:
                pairs += 1
            elif delete_misfits:
                cost += DELETE
            else:
                cost, pairs = cost + REROLE, pairs + 1
        costs.append(cost + DELETE * (pairs % 2) + DELETE * (system and pairs < 2))
    return min(costs)


class Alignment:
    """Costs of aligning the last rows with the last roles of the alternating string.

    Entry k of row i is for ``lengths(i)[k]`` roles. Of the table only every so
    many rows are kept; the trace fills in the others again, so that memory grows
    with the square root of the conversation.
    """

    def __init__(self, codes: str):
        self.codes, self.size = codes, len(codes)
        limit = quick_repair_cost(codes)
        self.below = limit // DELETE
        self.steps = np.arange(self.below + limit // INSERT + 1)
        self.stride = math.isqrt(self.size) + 1
        last = np.where(self.lengths(self.size) >= 0, INSERT * self.lengths(self.size), NEVER)
        self.kept, self.block = {self.size: last}, {}
        self.with_system = [NEVER] * (self.size + 1)  # costs if a system turn is still to come first
        self.after_system = [NEVER] * (self.size + 1)
        for i in range(self.size - 1, -1, -1):
            if codes[i] in "sS":
                self.after_system[i] = int(np.min(last, where=self.complete(i + 1, 2), initial=NEVER))
            keep = KEEP_TRUNCATED * codes[i].isupper() + self.after_system[i]
            self.with_system[i] = min(DELETE + self.with_system[i + 1], keep)
            last = self.fill(i, last)[0]
            if i % self.stride == 0:
                self.kept[i] = last

    def lengths(self, i: int) -> np.ndarray:
        return self.size - i - self.below + self.steps

    def complete(self, i: int, least: int) -> np.ndarray:
        """Which lengths are whole pairs of user and assistant, at least ``least`` roles."""
        return (self.lengths(i) % 2 == 0) & (self.lengths(i) >= least)

    def fill(self, i: int, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row i from row i + 1: the costs, and the least letter with which a cheapest edit begins."""
        code = self.codes[i]
        deleted = np.append(after[1:], NEVER) + DELETE
        fits = np.where(self.lengths(i) % 2 == 0, code in "uU", code in "aA")
        matched = after + (NEVER if code == "-" else KEEP_TRUNCATED * code.isupper()) + np.where(fits, 0, REROLE)
        costs = np.minimum(np.minimum.accumulate(np.minimum(deleted, matched) - INSERT * self.steps)
                           + INSERT * self.steps, NEVER)
        inserted = np.append(NEVER, costs[:-1]) + INSERT
        letters = np.where(costs == deleted, ord("D"), np.where(
            costs == inserted, ord("I"), np.where(fits, ord("K"), ord("R")))).astype(np.uint8)
        return costs, letters

    def row(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        if i not in self.block:
            end = min((i // self.stride + 1) * self.stride, self.size)
            after = self.kept[end]
            self.block = {end: (after, np.full(len(after), ord("I"), np.uint8))} if i == self.size else {}
            for j in range(end - 1, i - 1, -1):
                self.block[j] = self.fill(j, after)
                after = self.block[j][0]
        return self.block[i]

    def cheapest(self) -> tuple[int, str]:
        """The least cost, and of the audits with it the alphabetically least.

        All target lengths with the least cost are traced side by side; those
        whose next letter is not the least drop out.
        """
        costs, _ = self.row(0)
        plain = int(np.min(costs, where=self.complete(0, 0), initial=NEVER))
        total = min(plain, self.with_system[0])
        open_lengths = np.flatnonzero(self.complete(0, 0) & (costs == total))
        system, i, audit = self.with_system[0] == total, 0, []
        while i < self.size or not (self.lengths(i)[open_lengths] == 0).any():
            letters = self.row(i)[1][open_lengths]
            first = "K"
            if system and self.with_system[i] == DELETE + self.with_system[i + 1]:
                first = "D"
            letter = min([*map(chr, np.unique(letters)), *([first] if system else [])])
            open_lengths = open_lengths[letters == ord(letter)]
            audit.append(letter)
            if letter == "I":
                open_lengths, system = open_lengths - 1, False
                continue
            if letter == "D":
                open_lengths = open_lengths + 1
            elif system and letter == first == "K":
                rest = self.complete(i + 1, 2) & (self.row(i + 1)[0] == self.after_system[i])
                open_lengths = np.union1d(open_lengths, np.flatnonzero(rest))
            system, i = system and letter == first == "D", i + 1
        return total, "".join(audit)


@functools.lru_cache(maxsize=4096)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and audit of the best repair of rows given as one letter each.

    ``u``, ``a``, ``s`` and ``x`` (any other) tell the role, capitals that the row
    breaks off, and ``-`` that it must go.
    """
    return Alignment(codes).cheapest()


def _sorted_rows(rows: DataFrame) -> DataFrame:
    """Conversations in one piece each, their rows in order; equal turns by role, then text."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *rows.columns[1:])


def _by_conversation(rows: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str) -> DataFrame:
    """What ``function`` makes of each conversation's rows, which pass one by one and are never all held."""
    schema = T.StructType([rows.schema["conv_id"], *T.StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each_row = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        results = ((key, *result) for key, group in groupby(each_row, key=itemgetter(0)) for result in function(group))
        for some in batched(results, 256):
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*some), arrow.types)], schema=arrow)

    return rows.mapInArrow(run, schema)


def _judge(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Faults and cheapest edits of one conversation; of its texts only digests are held."""
    seen, codes, before = set(), [], None
    first_turn = last_turn = None
    turns = illegal = 0
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, given, turn, role, text in rows:
        if not given:
            continue
        if turn is not None and turn != last_turn:
            first_turn, last_turn, turns = turn if first_turn is None else first_turn, turn, turns + 1
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        end = text.rstrip(SPACE)[-1:]
        fault = ("blank" if not end else "duplicate" if digest in seen else None if end in ".!?" else "truncated")
        seen.add(digest)
        if fault:
            faults[fault] += 1
        illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
        code = before if before in ("u", "a", "s") else "x"
        codes.append("-" if fault in ("blank", "duplicate") else code.upper() if fault else code)
    cost, audit = cheapest_edits("".join(codes))
    yield last_turn - first_turn + 1 - turns if turns else 0, *faults.values(), illegal, cost, audit


def repair_report(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: missing turn numbers, faulty rows, cost and audit of the best repair.

    A row's first fault counts: ``blank`` without any character but white space,
    ``duplicate`` if an earlier row has its role and text, ``truncated`` unless it ends
    with ``.``, ``!`` or ``?``. ``illegal`` counts neighbours whose roles may not
    follow each other, ``gaps`` the numbers missing between the first and last turn.
    ``ids`` may name more conversations, which are reported as empty: zeros and no edits.

    Rows are taken by turn, those without one first; equal turns by role, then text. A
    missing role or text counts as one space. Rows without a conversation id form one
    conversation. An empty table gives an empty report. Columns other than ``conv_id``,
    ``turn``, ``role`` and ``text`` are not read, so their names do not matter.
    """
    rows = _given_rows(conversations)
    if ids is not None:
        named = ids.select("conv_id").distinct().select(
            "conv_id", F.lit(False).alias("given"), *[F.lit(None).alias(c) for c in ("turn", "role", "text")])
        rows = rows.unionByName(named)
    return _by_conversation(
        _sorted_rows(rows), _judge, "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
        "cost bigint, audit string")


def _given_rows(conversations: DataFrame) -> DataFrame:
    texts = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    return conversations.select("conv_id", F.lit(True).alias("given"), F.col("turn").cast("bigint").alias("turn"), *texts)


def _repair(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The rows of one conversation after its edits; the audit comes in the first row's place of the text."""
    audit = next(rows)[-1]
    size, place = len(audit) - audit.count("D"), 0
    for edit in audit:
        _, _, _, role, text = next(rows) if edit != "I" else (None, None, None, None, "")
        if edit == "D":
            continue
        if edit != "K":
            role = ("user", "assistant")[(place - size) % 2]
        yield place, edit, role, text
        place += 1


def repaired_turns(conversations: DataFrame, report: DataFrame) -> DataFrame:
    """The conversations after the edits of their ``repair_report``: a row for each turn left, from 0.

    Odd rows are treated as the report treats them. A conversation of which nothing
    is left has no row.
    """
    audits = report.select("conv_id", F.lit(False).alias("given"), F.lit(None).alias("turn"), F.lit(None).alias("role"),
                           F.col("audit").alias("text"))
    rows = _sorted_rows(_given_rows(conversations).unionByName(audits))
    return _by_conversation(rows, _repair, "turn int, edit string, role string, text string")


def _digest(turns: Iterator[tuple]) -> Iterator[tuple]:
    digest = hashlib.sha256()
    for _, turn, _, role, text in turns:
        digest.update(f"{chr(10) if turn else ''}{role}:{text}".encode())
    yield digest.hexdigest(),


def repair_summary(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """The report of every conversation named in ``ids``, with a digest of its repaired turns."""
    report = stored(repair_report(conversations, ids), "repair-report")
    # A conversation's repaired turns follow each other, so digests need no further shuffle.
    digests = _by_conversation(repaired_turns(conversations, report), _digest, "repaired_sha256 string")
    digests = digests.withColumnRenamed("conv_id", "repaired_id")
    return (report.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left")
            .select(*report.columns, F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
