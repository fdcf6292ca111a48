"""Scoring texts for toxicity with a string-kernel support vector machine.

Two words are alike as far as they share subsequences of three characters, which
may skip characters in between. A word that spells out another one, with up to
``GAP`` characters between its letters, counts as that word. Letters that stand
alone, one after the other, are read as one word. An insult with spaces or
characters inserted therefore weighs as much as the plain one. A text is compared
with another through the mean of its words' feature vectors, so what counts is
how densely insulting words stand, not how long a text is.

The kernel against all training texts is replaced by its Nyström approximation:
``LANDMARKS`` words that set toxic and other training texts apart span the
feature space. There the machine is linear, which makes the margin of a text the
mean of one number per word; whole texts of any length are scored in one pass
that remembers the words it has seen.

Training reads at most ``TRAINING_TEXTS`` labelled texts, chosen by a hash of
their id. Scoring covers every row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.texts import in_small_batches, slices
from starloom.sources.parquet import read_table

TRAINING_TEXTS = 6_000
LANDMARKS = 128
SPREAD = 8         # characters that a subsequence may spread over
GAP = 2            # characters between the letters of a word that is spelled out
SPELLED = 4        # letters of the shortest word that is looked for in this way
SHARPNESS = 4      # power of the word kernel
LONGEST_WORD = 32  # longer words are read in stretches of this length that overlap by half
CALM_WORDS = 20    # neutral words that every text is taken to hold besides its own
CACHED = 200_000   # words whose weight a task remembers
FOLDS = 5
_NOT_IN_WORDS = re.compile(r"[^\w\s]|_")
_LONE_LETTERS = re.compile(r"(?<!\S)(?:\w\s+){2,}\w(?!\S)")


def words_of(text) -> list[str]:
    """Lower-case words without punctuation; lone letters in a row as one word, long words in stretches."""
    if not isinstance(text, str):
        return []
    found = _LONE_LETTERS.sub(lambda run: "".join(run[0].split()), _NOT_IN_WORDS.sub("", text.lower())).split()
    if max(map(len, found), default=0) > LONGEST_WORD:
        half = LONGEST_WORD // 2
        found = [w[i:i + LONGEST_WORD] for w in found for i in range(0, max(len(w) - half, 1), half)]
    return found


class WordKernel:
    """Similarity of words to the landmarks, 0 to 1."""

    def __init__(self, landmarks: list[str]):
        self.letters = np.unique(self._codes(landmarks))
        self.features = np.unique(self._subsequences(landmarks)[1])
        self.rows = max((1 << 20) // len(self.features), 1)  # words at a time, so that their vectors stay small
        self.table = np.concatenate([self._counts(landmarks[i:i + self.rows]) for i in range(0, len(landmarks), self.rows)]).T
        self.table = self.table / self._lengths(landmarks)
        between = f"[^ ]{{0,{GAP}}}?"
        self.spellings = [(i, re.compile(f" {between.join(w)}(?= )")) for i, w in enumerate(landmarks) if len(w) >= SPELLED]

    @staticmethod
    def _codes(words: list[str]) -> np.ndarray:
        return np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)

    def _subsequences(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Owner and number of every gapped subsequence that has only letters of the landmarks."""
        codes, lengths = self._codes(words), np.array([len(w) + 2 for w in words])
        letter = np.minimum(np.searchsorted(self.letters, codes), len(self.letters) - 1)
        known = self.letters[letter] == codes
        owner, base, owners, numbers = np.repeat(np.arange(len(words)), lengths), len(self.letters), [], []
        for k in range(2, SPREAD):
            ends = np.flatnonzero((owner[:-k] == owner[k:]) & known[:-k] & known[k:])
            for j in range(1, k):
                at = ends[known[ends + j]]
                owners.append(owner[at])
                numbers.append((letter[at] * base + letter[at + j]) * base + letter[at + k])
        return np.concatenate(owners), np.concatenate(numbers)

    def _counts(self, words: list[str]) -> np.ndarray:
        """How often each word has each of the landmarks' subsequences."""
        owner, number = self._subsequences(words)
        at = np.minimum(np.searchsorted(self.features, number), len(self.features) - 1)
        known = self.features[at] == number
        counts = np.bincount(owner[known] * len(self.features) + at[known], minlength=len(words) * len(self.features))
        return counts.reshape(len(words), -1).astype(np.float32)

    @staticmethod
    def _lengths(words: list[str]) -> np.ndarray:
        """Lengths of the words' feature vectors, repeats of a subsequence taken singly."""
        letters = np.array([len(w) + 2 for w in words])
        return np.sqrt(sum((k - 1) * np.maximum(letters - k, 0) for k in range(2, SPREAD))).astype(np.float32)

    def __call__(self, words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), self.table.shape[1]), np.float32)
        for first in range(0, len(words), self.rows):
            out[first:first + self.rows] = self._counts(words[first:first + self.rows]) @ self.table
        out = np.minimum(out / self._lengths(words)[:, None], 1) ** SHARPNESS
        text, ends = f" {' '.join(words)} ", np.cumsum([len(w) + 1 for w in words])
        for landmark, spelling in self.spellings:
            found = [m.start() for m in spelling.finditer(text)]
            out[np.searchsorted(ends, found, "right"), landmark] = 1
        return out


@dataclass
class ToxicityModel:
    """``landmarks`` with their part in a word's weight, and the margin of a text without words."""

    landmarks: list[str]
    weights: np.ndarray
    bias: float

    def scorer(self):
        """A function that scores lists of texts, 0 to 1."""
        kernel, known = WordKernel(self.landmarks), {}

        def score(texts) -> np.ndarray:
            nonlocal known
            known = known if len(known) < CACHED else {}
            words = [words_of(t) for t in texts]
            new = list({w for ws in words for w in ws if w not in known})
            if new:
                known.update(zip(new, (kernel(new) @ self.weights).tolist()))
            sums = np.array([sum(map(known.__getitem__, ws)) for ws in words], float)
            margin = sums / (np.array([len(ws) for ws in words]) + CALM_WORDS) + self.bias
            return 1 / (1 + np.exp(-2 * np.clip(margin, -30, 30)))
        return score


def _support_vectors(x: np.ndarray, y: np.ndarray, cost: float) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear machine with squared hinge loss, both classes weighing alike."""
    signs = np.where(y > 0, 1.0, -1.0)
    share = cost * np.where(y > 0, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    full = np.c_[x, np.ones(len(x))]
    ridge, w = np.diag(np.r_[np.ones(x.shape[1]), 1e-6]), np.zeros(x.shape[1] + 1)
    for turn in range(50):  # Newton steps; the active set settles after a few
        active = signs * (full @ w) < 1
        a = full[active] * share[active, None]
        step = np.linalg.solve(ridge + a.T @ full[active], a.T @ signs[active])
        if np.allclose(step, w, atol=1e-9):
            break
        w = 0.5 * (w + step) if turn > 20 else step
    return w[:-1], float(w[-1])


def _landmarks(labelled: DataFrame) -> list[str]:
    """Words that set toxic texts apart, and the most common ones of the others."""
    split = F.pandas_udf(lambda texts: pd.Series([sorted(set(words_of(t))) for t in texts]), "array<string>")
    counts = (labelled.select("toxic", F.explode(split("text")).alias("word")).groupBy("word")
              .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("all")))
    rate = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    surplus = (F.col("toxic") - rate * F.col("all")) / F.sqrt(F.col("all") + 1.0)
    telling = counts.orderBy(surplus.desc(), "word").limit(LANDMARKS * 3 // 4)
    common = counts.orderBy(F.desc("all"), "word").limit(LANDMARKS // 4)
    return [r.word for r in telling.select("word").union(common.select("word")).distinct().orderBy("word").collect()]


def train(labelled: DataFrame) -> ToxicityModel:
    """A model from rows with a ``text`` and ``toxic`` (0 or 1).

    Only sums over the words of at most ``TRAINING_TEXTS`` texts reach the
    driver. Without texts of both kinds every score is 0.
    """
    labelled = labelled.where("toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    landmarks = _landmarks(labelled)
    if not landmarks or labelled.select("toxic").distinct().count() < 2:
        return ToxicityModel(["-"], np.zeros(1), -15.0)

    def embed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kernel = WordKernel(landmarks)
        for batch in slices(batches):
            words = [words_of(t) for t in batch["text"]]
            names = {w: i for i, w in enumerate({w for ws in words for w in ws})}
            like = kernel(list(names)) if names else np.zeros((1, len(landmarks)), np.float32)
            means = [like[[names[w] for w in ws]].sum(axis=0) / (len(ws) + CALM_WORDS) for ws in words]
            yield pd.DataFrame({"toxic": batch["toxic"], "mean": [m.astype(np.float32) for m in means]})

    rows = labelled.mapInPandas(embed, "toxic int, mean array<float>").toPandas()
    x, y = np.stack(rows["mean"]).astype(float), rows["toxic"].to_numpy(float)
    calm = len(x) // 10 + 1  # texts without any word join the calm ones, so that silence is not toxic
    x, y = np.r_[x, np.zeros((calm, x.shape[1]))], np.r_[y, np.zeros(calm)]
    like = WordKernel(landmarks)(landmarks).astype(float)
    values, vectors = np.linalg.eigh((like + like.T) / 2)
    kept = values > 1e-3 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    mapped = x @ whiten
    scale = np.sqrt((mapped ** 2).sum(axis=1).mean()) or 1.0
    weights, bias = _support_vectors(mapped / scale, y, cost=10_000.0)
    return ToxicityModel(landmarks, whiten @ weights / scale, bias)


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``toxicity``, 0 to 1, of each whole text; a null text counts as empty."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = model.scorer()
        for texts in batches:
            yield pd.Series(np.concatenate([scorer(texts[i:i + 256]) for i in range(0, len(texts), 256)] or [np.empty(0)]))

    return in_small_batches(documents).withColumn("toxicity", F.pandas_udf(score, "double")("text"))


def held_out(column: str = "doc_id") -> Column:
    """Whether a document's label is kept from training: one in ``FOLDS``, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def train_from_labels(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the labelled documents that are not held out."""
    chosen = (labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS))
    return train(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether its label was held out, its score, and the class that follows."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = with_toxicity(documents, train_from_labels(documents, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
