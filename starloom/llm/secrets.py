"""Credentials in texts: found by keyword, matched by pattern, proved by checksum.

One Aho-Corasick automaton passes over each text and reports every place where a
credential may start: the fixed beginning of its kind, or any four hexadecimal
digits for a bare hexadecimal key. A regular expression is tried only there.
Some kinds of token carry a checksum; they count only if it is right, so text that
merely looks like one is left alone.

=========  ====================================================================
kind       what it is
=========  ====================================================================
assign     a value of 6 characters or more given to a password, secret, token or key
access     a cloud access key id: ``AKIA`` and capitals or digits, 20 or more in all
hex        24 or more lower-case hexadecimal digits
github     a code host's token, CRC-32 in its last six characters
npm        a package registry's token, with the same checksum
xprv       an extended private key, double SHA-256 in Base58
age        a file encryption key, Bech32
nsec       a private signing key, Bech32
=========  ====================================================================
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
import zlib

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.texts import from_each_text
from starloom.sources.parquet import read_table

BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = b"123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = b"qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def crc_fits(match: re.Match) -> bool:
    """Whether the last six characters are the CRC-32 of those before, in base 62."""
    value = 0
    for digit in match[2]:
        value = value * 62 + BASE62.index(digit)
    return value == zlib.crc32(match[1])


def base58_fits(match: re.Match) -> bool:
    """Whether the last four bytes are the start of the double SHA-256 of those before."""
    value = 0
    for digit in match[0]:
        value = value * 58 + BASE58.index(digit)
    data = value.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def bech32_fits(match: re.Match) -> bool:
    """Whether prefix and data leave the remainder 1 under Bech32's generator."""
    prefix, _, data = match[0].lower().rpartition(b"1")
    state = 1
    for value in [*(c >> 5 for c in prefix), 0, *(c & 31 for c in prefix), *map(BECH32.index, data)]:
        top = state >> 25
        state = (state & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(BECH32_GENERATOR):
            state ^= term if top >> bit & 1 else 0
    return state == 1


# For each kind: how it may start (lower case), its pattern, and what makes a match valid.
KINDS = {
    "assign": (
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[1]) >= 6),
    "access": (("akia",), rb"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (tuple(map("".join, itertools.product("0123456789abcdef", repeat=4))),
            rb"[0-9a-f]+", lambda match: len(match[0]) >= 24),
    "github": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
               rb"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])", crc_fits),
    "npm": (("npm_",), rb"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])", crc_fits),
    "xprv": (("xprv",), rb"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![A-Za-z0-9])", base58_fits),
    "age": (("age-secret-key-1",), rb"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}(?![A-Za-z0-9])", bech32_fits),
    "nsec": (("nsec1",), rb"nsec1[02-9ac-hj-np-z]{58}(?![A-Za-z0-9])", bech32_fits),
}
UNCHECKED_KINDS = ("assign", "access", "hex")


@functools.cache
def _scanner():
    """The automaton over all beginnings, and each kind's compiled pattern."""
    automaton = ahocorasick.Automaton()
    for kind, (beginnings, _, _) in KINDS.items():
        for beginning in beginnings:
            automaton.add_word(beginning, (kind, len(beginning)))
    automaton.make_automaton()
    return automaton, {kind: re.compile(pattern) for kind, (_, pattern, _) in KINDS.items()}


def secrets_in(text: bytes) -> list[dict]:
    """Every secret of a UTF-8 text by start, then kind; places count code points.

    Matches of one kind never overlap: the leftmost wins, and one that turns out
    too short or fails its checksum still uses up its characters.
    """
    automaton, patterns = _scanner()
    used, found = dict.fromkeys(KINDS, 0), []
    for last, (kind, length) in automaton.iter(text.lower().decode("latin-1")):
        start = last + 1 - length
        match = patterns[kind].match(text, start) if start >= used[kind] else None
        if match:
            used[kind] = match.end()
            if KINDS[kind][2](match):
                found.append((start, kind, match.end()))
    if not found:
        return []
    points = np.concatenate([[0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)])
    order = {kind: i for i, kind in enumerate(KINDS)}
    return [{"kind": kind, "start": int(points[start]), "end": int(points[end])}
            for start, kind, end in sorted(found, key=lambda f: (f[0], order[f[1]]))]


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end), for every row.

    Texts are read whole, however long. A null or empty text has an empty array;
    repeated rows and rows without an id each give their own row; an empty table
    gives an empty one. Columns other than ``doc_id`` and ``text`` are not read, so
    their names do not matter. One pass without a shuffle.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    return from_each_text(documents, lambda text: (secrets_in(text),),
                          "secrets array<struct<kind:string,start:bigint,end:bigint>>", [pa.list_(span)])


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the unchecked kinds, their digest, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in UNCHECKED_KINDS]
    return found.select("doc_id", *counts, F.sha2(spans_text(of(*UNCHECKED_KINDS)), 256).alias("base_sha256"),
                        spans_text(F.col("secrets")).alias("spans"))
