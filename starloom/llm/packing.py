"""Packing tokenized documents into training sequences of one length.

A document is its token ids and an end id. Only documents longer than a
sequence are cut. Pieces are placed by best fit with a bounded number of open
sequences: each piece goes to the open sequence with the least room that still
holds it; when none does and all places are taken, the fullest closes and a new
one opens. Open sequences are kept by their free room, and a bitset of the rooms
in use finds the best fit with two integer operations.

Pieces are dealt to tasks, and ordered within them, by a hash, so every task
packs a random mix of lengths in bounded memory, no document or source can crowd
a task, and a recomputed task packs alike.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.texts import in_small_batches, slices
from starloom.sources.parquet import read_table

SEQUENCE = 4096      # tokens of a training sequence
OPEN = 4096          # sequences a task keeps open
END_ID = 1           # closes every document
CACHED = 300_000     # words whose ids a worker remembers


# Steps before byte pairs are merged that ``_LATIN_PIECES`` repeats for texts of ``_LATIN`` characters alone: letters
# of Western European languages, digits, ASCII, and the usual dashes, quotes and currency signs.
_LOWER_CASE = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
_WORDS_AS_BYTES = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
     "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
_LATIN = re.compile("[\x00-\x7FÀ-ÖØ-öø-ÿ\u2010-\u2027\u2030-\u205E\u20A0-\u20BF]*")
_LATIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\t-\r 0-9a-zß-öø-ÿ]+")


class WordTokenizer:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers.

    For tokenizers that drop white space and never join what it separates: each
    stretch between spaces is encoded once and remembered. If the tokenizer reads
    texts in lower case and parts letters from other signs, Latin texts are cut into
    those pieces instead. They repeat more often than words with their punctuation,
    and only the merging of their bytes is left to do.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.known = Tokenizer.from_str(definition), {}
        steps = json.loads(definition)
        added = steps.get("added_tokens") or []
        self.markers = [token["content"] for token in added]
        self.cuts_latin = (steps.get("normalizer") == _LOWER_CASE and steps.get("pre_tokenizer") == _WORDS_AS_BYTES
                           and not any(token["normalized"] for token in added))
        if self.cuts_latin:
            self.model, as_bytes = self.tokenizer.model, self.tokenizer.pre_tokenizer[1]
            self.byte_signs = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0x20C0) if _LATIN.fullmatch(chr(c))}

    def _is_latin(self, text: str) -> bool:
        return self.cuts_latin and _LATIN.fullmatch(text) is not None and not any(m in text for m in self.markers)

    def _encoded(self, words: list[str]) -> Iterator[list[int]]:
        return (found.ids for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False))

    def _merged(self, pieces: list[str]) -> Iterator[list[int]]:
        return ([token.id for token in self.model.tokenize(p.translate(self.byte_signs))] for p in pieces)

    def __call__(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > CACHED:
            self.known = {}
        latin = [self._is_latin(t) for t in texts]
        split = [_LATIN_PIECES.findall(t.lower()) if simple
                 else t.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for t, simple in zip(texts, latin)]
        for kind, encode in ((True, self._merged), (False, self._encoded)):
            new = list(set(chain.from_iterable(compress(split, (simple == kind for simple in latin)))).difference(self.known))
            for word, ids in zip(new, encode(new)):
                self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@functools.lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker, which keeps the words of earlier tasks."""
    return WordTokenizer(definition)


def tokenized_pieces(documents: DataFrame, definition: str, length: int = SEQUENCE, keep_ids: bool = False) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    ``definition`` is the content of a tokenizer file. With ``keep_ids`` the
    piece's token ids follow. A null text counts as empty: its piece is the end
    id alone.
    """
    width = 4 * length

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = worker_tokenizer(definition), np.array([END_ID], "<u4").tobytes()
        for batch in slices(batches):
            rows = []
            encoded = encode([t if isinstance(t, str) else "" for t in batch["text"]])
            for doc_id, ids in zip(batch["doc_id"].astype("Int64"), encoded):
                ids += end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part),
                                 *([np.frombuffer(part, "<i4")] if keep_ids else ())))
            yield pd.DataFrame(rows, columns=columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    columns = [c.split()[0] for c in schema.split(", ")]
    return in_small_batches(documents).select("doc_id", "text").mapInPandas(cut, schema)


class OpenSequences:
    """Best fit over a bounded number of open sequences."""

    def __init__(self, length: int, most: int):
        self.length, self.most = length, most
        self.by_room: list[list[int]] = [[] for _ in range(length + 1)]
        self.rooms = self.opened = self.count = 0  # rooms: bit r is set while a sequence has room r

    def _take(self, room: int) -> int:
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms ^= 1 << room
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that a piece of ``size`` tokens goes to, and its place there."""
        fitting = self.rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            if self.count == self.most:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
                self.count -= 1
            room, sequence = self.length, self.opened
            self.opened += 1
            self.count += 1
        left = room - size
        if left:
            self.by_room[left].append(sequence)
            self.rooms |= 1 << left
        else:
            self.count -= 1
        return sequence, self.length - room


def pack(pieces: DataFrame, length: int = SEQUENCE, most_open: int = OPEN) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each lies, without gaps or overlaps.

    Every piece needs a ``length`` of 1 to ``length`` tokens. Pieces of one
    document may lie in different sequences.
    """
    from pyspark import TaskContext

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequences, first = OpenSequences(length, most_open), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [sequences.place(n) for n in batch["length"].tolist()]
            yield batch.assign(sequence_id=[first + s for s, _ in placed], offset=[o for _, o in placed])

    order = F.xxhash64("doc_id", "piece", "ids_crc32")
    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"
    return pieces.repartition(order).sortWithinPartitions(order, "doc_id", "piece").mapInPandas(place, schema)


def packed_ids(placed: DataFrame) -> DataFrame:
    """``sequence_id`` and its ``ids``, from pieces that were tokenized with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(parts.getField("ids")).alias("ids"))


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The content of a tokenizer file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 4096 tokens: one row per piece, with its place."""
    return pack(tokenized_pieces(read_table(spark, folder, "documents"), tokenizer_definition()))
