"""Compact document fingerprints by one-permutation MinHash.

Every run of five words is hashed once. The top bits of the hash choose one of
``BINS`` bins, and a bin keeps its smallest hash. An empty bin copies a filled
one, chosen by draws of its own until one is filled (optimal densification), so
two texts that fill the same bins copy alike. After ``PROBES`` draws, which only
short texts need, the filled bin that comes first in the bin's own random order
is taken. Of every bin the lowest ``BITS`` bits are stored. Two fingerprints agree
in a bin by chance once in 2**``BITS``; the estimate of their Jaccard similarity
is corrected for that. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.storage import stored
from starloom.llm.texts import KEY, NO_ID, keyed_texts
from starloom.operators.ordering import ranked_within
from starloom.sources.parquet import read_table

WORDS = 5       # of a shingle
BIN_BITS = 7
BINS = 1 << BIN_BITS
PROBES = 8
BITS = 8        # stored of every bin


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS).cast("int")


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the stored bits of each bin for column ``text``, as small integers.

    A text of fewer than ``WORDS`` words is one shingle, and one without words,
    or a null, is the shingle of no words. Each step is a column of its own, so
    nothing is computed twice.
    """
    kept = rows.columns
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    out = rows.select("*", F.transform(words, lambda w: F.xxhash64(w)).alias("_words"))
    runs = F.transform(F.slice("_words", 1, F.greatest(F.size("_words") - (WORDS - 1), F.lit(0))), lambda h, i: F.xxhash64(
        h, *[F.get("_words", i + k) for k in range(1, WORDS)]))
    runs = F.when(F.size("_words") < WORDS, F.array(F.xxhash64("_words", F.size("_words")))).otherwise(runs)
    out = out.select(*kept, F.sort_array(runs).alias("_hashes"))
    least = F.filter("_hashes", lambda h, i: (i == 0) | (_bin(h) != _bin(F.get("_hashes", i - 1))))
    out = out.select(*kept, least.alias("_least"))
    out = out.select(*kept, "_least", F.map_from_arrays(F.transform("_least", _bin), "_least").alias("_of_bin"))

    def drawn(b: Column, k: int) -> Column:
        return F.pmod(F.xxhash64(b, F.lit(k)), F.lit(BINS)).cast("int")

    def copied(b: Column) -> Column:
        order = F.transform("_least", lambda h: F.struct(F.xxhash64(b, _bin(h)).alias("place"), h.alias("hash")))
        return F.array_min(order)["hash"]

    def fill(of_bin: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.coalesce(
            F.try_element_at(of_bin, b), *[F.try_element_at(of_bin, drawn(b, k)) for k in range(PROBES)], copied(b)).bitwiseAND((1 << BITS) - 1).cast("short"))

    # As the argument of a function the map is built once for a row, not once for a bin.
    full = F.transform(F.array("_of_bin"), fill)[0]
    return out.select(*kept, full.alias(name))


def packed(bits: str) -> Column:
    """A fingerprint as hexadecimal text, ``BITS`` bits for each bin."""
    return F.lower(F.array_join(F.transform(bits, lambda b: F.lpad(F.hex(b), BITS // 4, "0")), ""))


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of the texts behind two fingerprints."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x) / float(BINS)
    chance = 1.0 / (1 << BITS)
    return F.greatest(F.lit(0.0), (same - chance) / (1.0 - chance))


def with_edited_texts(documents: DataFrame) -> DataFrame:
    """Every text, and an edited copy whose last quarter comes from the start of the next document.

    Documents follow each other by id, then by a hash of the text, and the first
    follows the last; rows with equal ids and texts are one document, whose result
    they share. Gives ``place``, ``following`` (the next one's place), ``doc_id``,
    ``text`` and ``edited``. A null text counts as empty.
    """
    texts = keyed_texts(documents).withColumn("text", F.coalesce("text", F.lit("")))
    sizes = texts.select(*KEY, F.length("text").alias("size"), F.lit(0).alias("all")).distinct()
    order = stored(ranked_within(sizes, "all", KEY).select(*KEY, "size", F.col("rank").alias("place")), "fingerprint-order")
    order = order.withColumn("following", F.col("place") % F.lit(order.count() or 1) + 1)
    # Whole texts are dealt out once, by key; only borrowed beginnings travel on, to the key of the document that gets them.
    borrowers = order.select(F.col("following").alias("place"), F.struct(*KEY).alias("to"),
                             F.floor(F.col("size") / 4).cast("int").alias("want"))
    plan = stored(order.join(borrowers, "place"), "fingerprint-plan")
    placed = texts.join(plan.select(*KEY, "size", "place", "following"), KEY)
    starts = (texts.join(plan.select(*KEY, "want", "to"), KEY)
              .select("to.*", F.substring("text", F.lit(1), F.col("want")).alias("start"))
              .groupBy(*KEY).agg(F.first("start").alias("start")))
    kept = F.substring("text", F.lit(1), (F.col("size") - F.floor(F.col("size") / 4)).cast("int"))
    return placed.join(starts, KEY).select("place", "following", "doc_id", "text", F.concat(kept, "start").alias("edited"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: fingerprints of its text and of an edited copy, and how alike they and its successor are."""
    rows = with_edited_texts(read_table(spark, folder, "documents"))
    rows = rows.select("*", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    rows = with_fingerprint(with_fingerprint(rows, "text", "own").drop("text"), "edited", "other").drop("edited")
    rows = stored(rows, "fingerprints")
    successors = rows.groupBy(F.col("place").alias("following")).agg(F.first("own").alias("next"))
    return rows.join(successors, "following").select(
        F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "n_chars", "edited_sha256",
        packed("own").alias("fingerprint"), packed("other").alias("edited_fingerprint"),
        likeness("own", "other").alias("near_edited"), likeness("own", "next").alias("near_next"))
