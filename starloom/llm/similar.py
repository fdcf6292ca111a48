"""Joining documents whose word shingles overlap, and the components they form.

The join follows a token-group matrix: similar documents are partitioned into
groups, every group keeps the union of its members' tokens, and a document is
compared with a group's members only if enough of its tokens occur in that
union. The groups come from an exact filter. For a Jaccard similarity of at
least t, two sets of n and m >= n tokens differ in at most n(1-t)/t tokens, so
when the token space is cut into one part more than that, the sets agree on at
least one part in full. Documents that agree on a part meet in the group named
by the smallest set that holds it, and no link can be missed. A document alone
with all its parts meets nobody.

Equal sets count once, however many rows have them. A group of more than
``BLOCK`` sets is cut into blocks, and a few sets visit every block. What most of
the visitors have in common is the group's centre, and each set is known by the
tokens in which it differs from the centre. If two sets differ from it by so
little that they must be similar, both are similar to the set nearest the centre,
and a link to that set serves for all. Any other two similar sets, by the triangle
inequality, share a known number of the tokens in which they differ from the
centre. Sets that are not connected yet and share fewer with all others have no
link. The rest visits every block or, where that takes more rows, meets in a
narrower group for each of the rarer tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.hashing import mix64
from starloom.llm.storage import stored
from starloom.llm.texts import KEY, NO_ID, id_key, keyed_texts, shingle_hashes, slices, text_key, utf8, whole_groups
from starloom.operators.graph import connected_components
from starloom.sources.parquet import read_table

BLOCK = 128  # sets of one group that are compared with each other at once
VISITORS = 16  # sets whose common tokens are the centre of a larger group
CELL = ["group", "cell"]


def _set_id(tokens: np.ndarray) -> int:
    """A 64-bit name for a set of tokens."""
    return int(np.int64(mix64(mix64(tokens ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True)).view(np.int64)[0]))


class _Parts:
    """Hashes of the parts of the token space on which similar sets must agree.

    Sizes fall into classes whose bounds grow by 1/t, so two similar sets are
    in the same class or in neighbouring ones; each set is cut as its own class
    and the one below prescribe.

    Agreeing on a part that is empty says nothing. There are therefore a few more
    parts than the differing tokens can reach together with the empty ones, and
    empty parts are left out. A set with more empty parts than expected keeps
    them; a pair can only depend on them if both sets do.
    """

    def __init__(self, percent: int):
        self.percent, self.bounds, self.cuts = percent, [1], []

    def _add_class(self) -> None:
        low = self.bounds[-1]
        high = max(low + 1, -(-low * 100 // self.percent))
        most = (high - 1) * (100 - self.percent) // self.percent  # tokens in which similar sets differ
        parts = most + 1
        while parts < 2 * most + 2:
            empty = parts * math.exp(-low / parts)
            if parts - empty - 2 * math.sqrt(empty) > most:
                break
            parts += 1
        self.bounds.append(high)
        self.cuts.append((most, parts))

    def __call__(self, tokens: np.ndarray) -> np.ndarray:
        while self.bounds[-1] <= len(tokens):
            self._add_class()
        size_class = int(np.searchsorted(self.bounds, len(tokens), "right")) - 1
        out, scrambled = [], mix64(tokens)
        for c in range(max(size_class - 1, 0), size_class + 1):
            most, parts = self.cuts[c]
            if most:  # else only equal sets are similar
                sums = np.zeros(parts, np.uint64)
                np.add.at(sums, (tokens % np.uint64(parts)).astype(np.int64), scrambled)
                names = mix64(np.arange(parts, dtype=np.uint64) + np.uint64(c << 40))
                full = sums != 0
                out.append(mix64(sums ^ names)[full if np.count_nonzero(full) > most else slice(None)])
        return np.concatenate(out).view(np.int64) if out else np.empty(0, np.int64)


def _describe(words: int):
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            sets = [shingle_hashes(utf8(t), words) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "salt": batch["salt"],
                                "n_shingles": [len(s) for s in sets], "set_id": [_set_id(s) for s in sets]})
    return describe


def _cut(words: int, percent: int, named: bool):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts_of = _Parts(percent)
        for batch in slices(batches):
            sets = [s for t in batch["text"] if len(s := shingle_hashes(utf8(t), words))]
            found = [parts_of(s) for s in sets]
            if found:
                out = {"part": np.concatenate(found)}
                if named:
                    out["set_id"] = np.repeat([_set_id(s) for s in sets], [len(f) for f in found])
                yield pd.DataFrame(out)
    return cut


def _send(words: int):
    """A set's tokens, once for every cell that it takes part in."""
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            rows = []
            for text, set_id, cells in zip(batch["text"], batch["set_id"], batch["cells"]):
                tokens = shingle_hashes(utf8(text), words).tobytes()
                rows += [(c["group"], c["cell"], c["at_home"], c["visits"], set_id, tokens) for c in cells]
            yield pd.DataFrame(rows, columns=[*CELL, "at_home", "visits", "set_id", "tokens"])
    return send


def _links_of_cell(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links within a cell.

    Pairs that earlier links connect already are left out; components stay whole.
    """
    sizes = np.array([len(s) for s in sets])
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    leader = np.arange(len(sets))
    links = []
    union = np.bincount(token)
    for q in range(len(sets)):
        own = token[starts[q]:starts[q] + sizes[q]]
        if (leader == leader[q]).all() or 100 * np.count_nonzero(union[own] > 1) < percent * sizes[q]:
            continue  # nothing is left to link, or too few of its tokens occur anywhere else
        has = np.zeros(len(union), bool)
        has[own] = True
        shared = np.add.reduceat(has[token], starts)
        for other in np.flatnonzero(100 * shared >= percent * (sizes[q] + sizes - shared)):
            if leader[other] != leader[q]:
                links.append((int(ids[q]), int(ids[other])))
                leader[leader == leader[other]] = leader[q]
    return links


def _centre(sets: list[np.ndarray]) -> np.ndarray:
    """The tokens that more than half of the sets hold."""
    if not sets:
        return np.empty(0, np.uint64)
    tokens, times = np.unique(np.concatenate(sets), return_counts=True)
    return tokens[2 * times > len(sets)]


def _compare(percent: int, place: bool = False):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links of each cell and, to ``place`` its sets, how they differ from the group's centre; rows arrive sorted by cell.

        Two sets are surely similar if their ``far`` add up to zero or less.
        """
        for rows in whole_groups(batches, CELL):
            rows, links, places = rows.drop_duplicates([*CELL, "set_id"]), [], []
            for (group, _), cell in rows.groupby(CELL, sort=False):
                ids, sets = cell["set_id"].to_numpy(), [np.frombuffer(t, np.uint64) for t in cell["tokens"]]
                if len(cell) > 1:
                    links += [(group, a, b, 0, None) for a, b in _links_of_cell(ids, sets, percent)]
                if place and cell["visits"].any():
                    centre = _centre([s for s, visits in zip(sets, cell["visits"]) if visits])
                    for set_id, tokens, at_home in zip(ids, sets, cell["at_home"]):
                        if at_home:
                            apart = np.setxor1d(tokens, centre, assume_unique=True)
                            far = (100 + percent) * len(apart) - (100 - percent) * len(tokens)
                            places.append((group, set_id, set_id, far, apart.view(np.int64)))
            yield pd.DataFrame(links + places, columns=["group", "a", "b", "far", "apart"])
    return compare


def _least_key(column: Column) -> Column:
    """The smallest of a group's keys, given as structs; keys without an id come last."""
    least = F.min(F.struct((column["doc_id"] == NO_ID).alias("missing"), column.alias("key")))
    return least["key"]


def _meet(texts: DataFrame, one: DataFrame, members: DataFrame, words: int, percent: int, place: bool = False) -> DataFrame:
    """What ``_compare`` finds when ``members`` meet: each set in one block, and visitors in all blocks of their group."""
    blocks = F.ceil(F.col("n") / F.lit(BLOCK)).cast("int")
    members = members.withColumn("blocks", blocks).withColumn("home", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
    cells = members.withColumn(
        "cell", F.explode(F.when(F.col("visits"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("home"))))
    cells = cells.groupBy("set_id").agg(F.collect_list(F.struct(
        *CELL, (F.col("cell") == F.col("home")).alias("at_home"), "visits")).alias("cells"))
    met = (texts.join(cells.join(one, "set_id"), KEY)
           .mapInPandas(_send(words), "group long, cell int, at_home boolean, visits boolean, set_id long, tokens binary")
           .repartition(*CELL).sortWithinPartitions(*CELL)
           .mapInPandas(_compare(percent, place), "group long, a long, b long, far long, apart array<long>"))
    return stored(met, "similar-met")


def _still_apart(places: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """``places`` in groups that ``links`` do not connect yet.

    ``rest`` marks the sets outside the group's largest component. A set can only be
    similar to one of another component if both differ from the centre in at least
    ``need`` common tokens.
    """
    named = connected_components(links).withColumnRenamed("node", "set_id")
    placed = places.join(named, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    largest = (placed.groupBy("group", "component").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("group").agg(F.max(F.struct("n", "component")).alias("most"), F.count(F.lit(1)).alias("parts"))
               .where("parts > 1").select("group", F.col("most.component").alias("main")))
    placed = placed.join(largest, "group").withColumn("rest", F.col("component") != F.col("main"))
    nearest = placed.groupBy("group").agg(F.min("far").alias("any_far"), F.min(F.when(F.col("rest"), F.col("far"))).alias("rest_far"))
    other = F.when(F.col("rest"), F.col("any_far")).otherwise(F.col("rest_far"))
    need = F.greatest(F.lit(1), F.ceil((F.col("far") + other) / F.lit(2 * (100 + percent)))).cast("int")
    return stored(placed.join(nearest, "group").select("group", "set_id", "rest", need.alias("need"), "apart"), "similar-apart")


def _shared_tokens(apart: DataFrame) -> DataFrame:
    """Tokens in which a set and others differ from the centre, rarest first (``place``), for sets that share enough."""
    tokens = apart.select("group", "set_id", "rest", "need", F.explode("apart").alias("token"))
    shared = (tokens.groupBy("group", "token").agg(F.count(F.lit(1)).alias("times"), F.max("rest").alias("open"))
              .where("times > 1 and open").drop("open"))
    of_set = Window.partitionBy("group", "set_id")
    return (tokens.join(shared, ["group", "token"])
            .withColumn("place", F.row_number().over(of_set.orderBy("times", "token")))
            .withColumn("n_tokens", F.count(F.lit(1)).over(of_set)).where("n_tokens >= need"))


def _sized(members: DataFrame) -> DataFrame:
    return members.join(members.groupBy("group").agg(F.count(F.lit(1)).alias("n")), "group")


def _next_members(tokens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sets that visit, or are visited in, the blocks of their group, and the members of narrower groups."""
    tokens = stored(tokens.where("place <= n_tokens - need + 1"), "similar-tokens")
    sets = tokens.groupBy("group", "set_id").agg(F.max("rest").alias("visits"), F.count(F.lit(1)).alias("tokens"))
    groups = (sets.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.count_if("visits").alias("n_rest"), F.sum("tokens").alias("tokens"))
              .where("n > 1 and n_rest > 0").withColumn("narrow", F.col("n_rest") * F.floor(F.col("n") / F.lit(BLOCK)) > F.col("tokens")))
    visiting = sets.join(groups.where("not narrow").select("group", "n"), "group").select("group", "set_id", "n", "visits")
    narrower = tokens.join(groups.where("narrow").select("group"), "group").select(
        F.xxhash64("group", "token").alias("group"), "set_id", "rest")
    once = (narrower.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.max("rest").alias("open"),
                                          F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("sets"))
            .where("n > 1 and open").groupBy("n", "sets").agg(F.min("group").alias("group")))  # equal groups count once
    return visiting, narrower.join(once.select("group", "n"), "group").select("group", "set_id", "n")


def similar_sets(texts: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between similar, different sets; enough to connect their components."""
    often = (texts.mapInPandas(_cut(words, percent, False), "part long")
             .groupBy("part").count().where("count > 1").select("part"))
    parts = stored(texts.mapInPandas(_cut(words, percent, True), "part long, set_id long")
                   .join(often, "part", "left_semi").distinct(), "similar-parts")
    groups = parts.groupBy("part").agg(F.min("set_id").alias("group"), F.max("set_id").alias("last")).where("group < last")
    members = _sized(stored(parts.join(groups, "part").select("group", "set_id").distinct(), "similar-groups"))
    one = sets.groupBy("set_id").agg(F.min(F.struct(*KEY)).alias("one")).select("set_id", "one.*")
    few = (F.col("n") > BLOCK) & (F.pmod(F.xxhash64("set_id", F.lit(1)), "n") < VISITORS)
    links = None
    while links is None or not members.isEmpty():
        met = _meet(texts, one, members.withColumn("visits", few), words, percent, place=True)
        found = met.where("apart is null").select("a", "b")
        links = found if links is None else links.unionByName(found)
        places = met.where("apart is not null").select("group", F.col("a").alias("set_id"), "far", "apart")
        if places.isEmpty():
            break
        nearest = places.groupBy("group").agg(F.min(F.struct("far", "set_id")).alias("nearest"))
        links = links.unionByName(places.join(nearest, "group").where("far + nearest.far <= 0 and set_id != nearest.set_id")
                                  .select(F.col("set_id").alias("a"), F.col("nearest.set_id").alias("b")))
        visiting, narrower = _next_members(_shared_tokens(_still_apart(places, links, percent)))
        links = links.unionByName(_meet(texts, one, visiting, words, percent).where("apart is null").select("a", "b"))
        members = stored(narrower, "similar-groups")
    return links


def components(documents: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id``, ``salt``, ``n_shingles`` and the component of every row of ``documents``.

    Two rows are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths. ``component`` is the smallest
    (``doc_id``, ``salt``) that links reach, rows without an id coming last. A text without words, or none at
    all, is linked with nothing. Keys are those of ``texts.keyed_texts``.
    """
    texts = keyed_texts(documents)
    sets = stored(texts.mapInPandas(_describe(words), "doc_id long, salt long, n_shingles long, set_id long"), "similar-sets")
    full = sets.where("n_shingles > 0")
    named = connected_components(similar_sets(texts, full, words, percent)).withColumnRenamed("node", "set_id")
    least = full.groupBy("set_id").agg(_least_key(F.struct(*KEY)).alias("one"))
    grouped = least.join(named, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    first = grouped.groupBy("component").agg(_least_key(F.col("one")).alias("first"))
    of_set = grouped.join(first, "component").select("set_id", "first")
    own = F.struct(*KEY)
    found = sets.join(of_set, "set_id", "left").select(
        *KEY, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(own).alias("component"))
    return stored(found, "similar-components")


def one_per_component(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of every component of similar texts: that with the smallest key."""
    kept = (components(documents, words, percent).where("component = struct(doc_id, salt)")
            .groupBy(F.col("doc_id").alias("_key"), F.col("salt").alias("_salt")).agg(F.count(F.lit(1)).alias("copies")))
    rows = documents.withColumns({"_key": id_key(), "_salt": text_key()})
    if kept.where("copies > 1").isEmpty():
        rows = rows.join(kept, ["_key", "_salt"], "left_semi")
    else:  # rows with equal ids and texts
        rows = rows.join(kept, ["_key", "_salt"]).dropDuplicates(["_key", "_salt"])
    return rows.select(*[f"`{c}`" for c in documents.columns])


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its distinct three-word shingles and the smallest id in its component."""
    found = components(read_table(spark, folder, "documents"))
    return found.select(F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "n_shingles",
                        F.when(F.col("component.doc_id") != NO_ID, F.col("component.doc_id")).alias("component_id"))
