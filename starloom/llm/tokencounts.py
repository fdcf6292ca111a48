"""Counting the tokens of texts under a unigram vocabulary, without making them.

The best segmentation of a text has the largest sum of token scores. An
Aho-Corasick automaton lists every vocabulary entry that ends at each character,
and a dynamic program carries the best score and its number of tokens from left
to right. Ties go to the entry that starts first, as the tokenizer has it.
Characters that no entry covers cost the lowest score less ``UNKNOWN_PENALTY``,
and a run of them is one token.

Entries never join what a space separates, so a text is counted word by word and
counts of words are remembered: memory stays bounded and long texts take time in
proportion.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.parquet import read_table

SPACE = "▁"          # how vocabularies write a space
UNKNOWN_PENALTY = 10.0
CACHED = 500_000          # words whose counts a task remembers
_STRETCH = re.compile(f"{SPACE}*[^{SPACE}]*")


class TokenCounter:
    """Counts tokens of texts; ``vocabulary`` lists entries with their scores."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        self.automaton, self.known = ahocorasick.Automaton(), {}
        scores: dict[str, float] = {}
        for entry, score in vocabulary:
            if entry:
                scores[entry] = score
        for entry, score in scores.items():
            self.automaton.add_word(entry, (len(entry), score))
        self.automaton.make_automaton()
        self.single = {e for e in scores if len(e) == 1}
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY

    def best(self, text: str) -> tuple[int, bool, bool]:
        """Tokens of one stretch, and whether its first and last are unknown."""
        n = len(text)
        if self.single.issuperset(text):  # nothing can be unknown
            best, tokens = [0.0] + [-math.inf] * n, [0] * (n + 1)
            for last, (length, score) in self.automaton.iter(text):  # longest first at each end
                total = best[last + 1 - length] + score
                if total > best[last + 1]:
                    best[last + 1], tokens[last + 1] = total, tokens[last + 1 - length] + 1
            return tokens[n], False, False
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
        for last, (length, score) in self.automaton.iter(text):
            ending[last + 1].append((length, score))
        # score, tokens, whether the last token is unknown, whether the first is
        state: list[tuple[float, int, bool, bool]] = [(0.0, 0, False, False)]
        for end in range(1, n + 1):
            options = sorted(ending[end], reverse=True)
            if not any(length == 1 for length, _ in options):
                options.append((1, self.unknown))
                missing = True
            else:
                missing = False
            top = None
            for i, (length, score) in enumerate(options):
                before = state[end - length]
                total = before[0] + score
                if top is None or total > top[0]:
                    odd = missing and i == len(options) - 1
                    joined = odd and before[2]
                    top = (total, before[1] + (not joined), odd, odd if end == length else before[3])
            state.append(top)
        return state[-1][1], state[-1][3], state[-1][2]

    def __call__(self, text) -> int:
        if not isinstance(text, str) or not text:
            return 0
        total, open_run = 0, False
        for stretch in _STRETCH.findall(SPACE + text.replace(" ", SPACE)):
            if not stretch:
                continue
            found = self.known.get(stretch)
            if found is None:
                if len(self.known) >= CACHED:
                    self.known.clear()
                found = self.known[stretch] = self.best(stretch)
            count, first, last = found
            total += count - (open_run and first)
            open_run = last
        return total


def with_token_counts(documents: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """``documents`` with ``n_tokens`` of each whole text; a null or empty text has none.

    No entry of ``vocabulary`` may hold a space after another character.
    """
    inner = [e for e, _ in vocabulary if SPACE in e.lstrip(SPACE)]
    if inner:
        raise ValueError(f"entries that join words: {inner[:3]}")

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(vocabulary)
        for texts in batches:
            yield texts.map(counter, na_action=None).astype("int64")

    return documents.withColumn("n_tokens", F.pandas_udf(count, "long")("text"))


def piece_vocabulary(folder: str | None = None, name: str = "piece_bpe_32k.model") -> list[tuple[str, float]]:
    """Entries and scores of a SentencePiece file, without control, byte and unknown entries."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    plain = [i for i in range(pieces.get_piece_size())
             if not (pieces.is_control(i) or pieces.is_byte(i) or pieces.is_unknown(i) or pieces.is_unused(i))]
    return [(pieces.id_to_piece(i), pieces.get_score(i)) for i in plain]


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the tokens of its text, to size a corpus before it is tokenized."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_token_counts(documents, piece_vocabulary()).select("doc_id", "n_tokens")
