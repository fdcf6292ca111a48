"""Mixing document sources to target weights.

Each source is one long stream of words, cut into blocks of (nearly) one length.
The mix is a row of slots, dealt over output shards. A shard draws how many of
its slots each source gets: the slots are strata of the cumulative target
shares, and a slot on the border of two sources goes to one of them by a uniform
draw, so counts are multinomial in expectation and never off by more than one.
The slots of a source take its blocks in the order of a pseudorandom permutation
of their indices, a fresh one for every pass, and blocks and slots then meet in
a join on the block index.

Everything is a DataFrame expression. Draws and permutations are hashes of
indices, so reruns and recomputed tasks agree. Positions in a source come from
sums over small cells of documents, so a source that holds most rows is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.storage import stored
from starloom.llm.texts import KEY, id_key, text_key
from starloom.sources.parquet import read_table

WORD = r"\S+"            # white space is ASCII's: space, tab, line and page breaks
WORD_AND_SPACE = r"\S+\s*"
WEIGHTS = (3, 1, 2)     # of the sources in order, repeating
TOTAL = 1.5             # words of the mix for each word of the input
MOST = 2                # times a source's words may be taken
BLOCK = 128             # words of a block, at most
SHARD = 1 << 16         # slots of an output shard, about
CELL = 1024             # documents numbered together, about
ROUNDS = 24             # of a permutation
SEED = 11


def _source_key(column: str = "source") -> Column:
    """A source's name as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), column), F.lit(""))


def source_targets(sizes: DataFrame) -> DataFrame:
    """The ``target`` of every source, from one row per source with ``source`` and ``source_size``.

    Sources share ``TOTAL`` times all words by weight. None takes more than
    ``MOST`` times its own words; what it leaves is shared by the others in the
    same way. Adds ``source_no``, the rank by code point with a missing name
    last. The table has a row per source name, so its windows stay small.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    first_full = Window.orderBy("fills_at", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    total = F.lit(TOTAL) * F.sum("source_size").over(everything)
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    before = [F.coalesce(F.sum(c).over(first_full), F.lit(0.0)) for c in ("most", "weight")]
    all_weight = F.sum("weight").over(everything)
    level = (total - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)) / F.nullif(
        F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything), F.lit(0.0))
    return (sizes.withColumn("source_no", F.row_number().over(named))
            .withColumn("weight", F.element_at(weights, (F.col("source_no") - 1) % len(WEIGHTS) + 1))
            .withColumn("most", F.lit(float(MOST)) * F.col("source_size"))
            .withColumn("fills_at", F.col("most") / F.col("weight"))
            .withColumn("full", total - before[0] >= F.col("fills_at") * (all_weight - before[1]))
            .withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * level))
            .select("source", "source_no", "source_size", "target"))


def _uniform(*parts) -> Column:
    return F.pmod(F.xxhash64(F.lit(SEED), *parts), F.lit(1 << 40)) / float(1 << 40)


def _permuted(index: Column, size: Column, *names) -> Column:
    """The image of ``index`` under a pseudorandom permutation of 0 .. size-1.

    Every round pairs the indices by a random reflection and swaps a pair or
    not by a hash of it.
    """
    def swap_or_not(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(r, *names), size) - x, size)
        return F.when(F.xxhash64(F.greatest(x, partner), r, *names) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, swap_or_not)


def _taken_blocks(sources: DataFrame) -> DataFrame:
    """``source_no``, ``block`` and how many ``times`` the mix takes it."""
    slots = F.col("target") / F.col("source_size") * F.col("blocks")
    running = Window.orderBy("source_no")
    everything = Window.partitionBy()
    drawn = (sources.where("source_size > 0").withColumn("slots", slots)
             .withColumn("shards", F.ceil(F.sum("slots").over(everything) / SHARD))
             .withColumn("upto", F.sum("slots").over(running) / F.col("shards"))
             .withColumn("after", F.coalesce(F.lag("upto").over(running), F.lit(0.0)))
             .withColumn("shard", F.explode(F.sequence(F.lit(1), F.col("shards")))))

    def border(at: str) -> Column:
        whole = F.floor(at)
        return whole + F.when(_uniform("shard", whole) < F.col(at) - whole, 1).otherwise(0)

    counts = drawn.withColumn("count", border("upto") - border("after"))
    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.withColumn("first", F.coalesce(F.sum("count").over(earlier), F.lit(0))).where("count > 0")
    # The windows leave all shards in one task; their slots are far more rows and are dealt out.
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slot = (firsts.select("source_no", "shard", "blocks", "first", "count").repartition(tasks, "source_no", "shard")
            .select("source_no", "blocks", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("count") - 1)).alias("slot"))
            .where(F.col("slot") < MOST * F.col("blocks")))
    turn = F.floor(F.col("slot") / F.col("blocks"))
    return (slot.select("source_no", _permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), "source_no", turn).alias("block"))
            .groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("times")))


def mix_plan(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: its size, its source's size and target, and what the mix takes.

    ``parts`` lists the stretches of its words that blocks cover (``start`` from
    0, ``words``, ``times`` taken) and ``taken`` sums them up. A null text has no
    words; a null source is a source.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = stored(documents.select("doc_id", id_key().alias("_key"), text_key().alias("salt"), "source", size.alias("size")), "mix-sizes")
    cells = -(-rows.count() // CELL) or 1
    rows = rows.select("*", _source_key().alias("name"), F.pmod(F.xxhash64("_key", "salt"), F.lit(cells)).alias("cell"))
    sums = rows.groupBy("name", "cell").agg(F.first("source").alias("source"), F.sum("size").alias("words"))
    sources = source_targets(sums.groupBy("name").agg(F.first("source").alias("source"), F.sum("words").alias("source_size")))
    blocks = F.greatest(F.ceil(F.col("source_size") / BLOCK), F.lit(1))
    sources = stored(sources.withColumn("blocks", blocks)
                     .withColumn("block_words", F.greatest(F.ceil(F.col("source_size") / F.col("blocks")), F.lit(1))), "mix-sources")
    earlier = Window.partitionBy("name").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cell_starts = (sums.withColumn("cell_start", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("source", "words")
                   .join(sources.withColumn("name", _source_key()).drop("source"), "name"))
    in_cell = Window.partitionBy("name", "cell").orderBy("_key", "salt")
    placed = (rows.withColumn("row", F.row_number().over(in_cell))
              .withColumn("before", F.sum("size").over(in_cell.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
              .join(cell_starts, ["name", "cell"])
              .withColumn("start", F.col("cell_start") + F.col("before")))
    length, end = F.col("block_words"), F.col("start") + F.col("size")
    covered = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / length), F.floor((end - 1) / length)))
    # The table of taken blocks grows with the text, though Spark sizes it by its few sources.
    taken = _taken_blocks(sources).hint("merge")
    pieces = placed.withColumn("block", F.explode_outer(covered)).join(taken, ["source_no", "block"], "left")
    begin = F.greatest("start", F.col("block") * length)
    part = F.when(F.col("times") > 0, F.struct(
        (begin - F.col("start")).alias("start"), (F.least(end, (F.col("block") + 1) * length) - begin).alias("words"), "times"))
    alike = ["doc_id", "salt", "size", "source_size", "target"]
    return (pieces.groupBy("source_no", "cell", "row").agg(
                *[F.first(c).alias(c) for c in alike], F.array_sort(F.collect_list(part)).alias("parts"))
            .select(*alike, "parts", F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["words"] * p["times"]).alias("taken")))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix as documents: the taken words of each document, in one row for each time around.

    Columns are those of ``documents``; ``n_chars``, where present, is that of
    the new text. White space stays with the word before it.
    """
    plan = (mix_plan(documents).where("taken > 0")
            .select(id_key().alias("_key"), F.col("salt").alias("_salt"), "parts",
                    F.explode(F.sequence(F.lit(1), F.array_max(F.col("parts.times")))).alias("_turn")))
    rows = documents.withColumns({"_key": id_key(), "_salt": text_key()}).dropDuplicates(["_key", "_salt"])
    words = F.regexp_extract_all("text", F.lit(WORD_AND_SPACE), F.lit(0))
    cut = F.transform(F.filter("parts", lambda p: p["times"] >= F.col("_turn")),
                      lambda p: F.array_join(F.slice(F.col("_words"), (p["start"] + 1).cast("int"), p["words"].cast("int")), ""))
    mixed = rows.join(plan, ["_key", "_salt"]).withColumn("_words", words).withColumn("text", F.array_join(cut, ""))
    if "n_chars" in documents.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return mixed.select(*[f"`{c}`" for c in documents.columns])


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    return mix_plan(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")
