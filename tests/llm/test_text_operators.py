"""Text operators against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import hashlib
import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import fingerprints, licenses, mixing, neighbours, packing, repeats, similar, tokencounts, toxicity, warc
from starloom.llm.texts import text_key

OPERATORS = [
    repeats.remove_repeats, similar.components, similar.one_per_component, mixing.mix_plan, mixing.mixed_documents,
    licenses.find_licences, lambda d: packing.pack(packing.tokenized_pieces(d, packing.tokenizer_definition())),
    lambda d: fingerprints.with_fingerprint(fingerprints.with_edited_texts(d), "text", "bits"),
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_an_empty_table_gives_an_empty_result(documents, operator):
    assert operator(documents.limit(0)).count() == 0


def _rows(documents):
    return [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]


@pytest.mark.parametrize("hot", [repeats.HOT_SPANS, 0])
def test_repeated_bytes_are_exactly_those_of_repeated_strings(documents, hot):
    texts = [(i, (t or "").encode()) for i, t in _rows(documents)]
    often = Counter(b[i:i + 200] for _, b in texts for i in range(len(b) - 199))
    expected = Counter()
    for doc_id, data in texts:
        covered = {p for i in range(len(data) - 199) if often[data[i:i + 200]] > 1 for p in range(i, i + 200)}
        expected[doc_id, hashlib.sha256(bytes(b for p, b in enumerate(data) if p not in covered)).hexdigest(), len(covered)] += 1
    if hot:
        found = repeats.remove_repeats(documents).select("doc_id", "kept.kept_sha256", "kept.n_removed").collect()
        assert Counter(map(tuple, found)) == expected
    else:  # every open window counted by key instead of within a task
        ranges = defaultdict(set)
        for r in repeats.repeated_ranges(repeats.keyed_texts(documents), hot_spans=0).collect():
            ranges[r.doc_id, r.salt].update(range(r.start, r.end))
        copies = Counter(r for r in documents.select("doc_id", text_key().alias("h")).where("doc_id is not null").collect())
        total = sum(len(v) * copies[k] for k, v in ranges.items() if k in copies)
        assert total == sum(n * removed for (doc_id, _, removed), n in expected.items() if doc_id is not None)


def test_components_of_similar_texts(documents):
    rows = _rows(documents)
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 3]) for i in range(max(len(words) - 2, 1))} if words else set())
    leader = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                leader = [leader[i] if x == leader[j] else x for x in leader]
    groups = Counter(leader)
    found = Counter(tuple(r.component) for r in similar.components(documents).collect())
    assert sorted(found.values()) == sorted(groups.values())


def test_latin_texts_are_cut_as_the_tokenizer_cuts_them():
    encode = packing.WordTokenizer(packing.tokenizer_definition())
    signs = [chr(c) for c in range(0x2100) if not chr(c).isspace()]
    latin = [c for c in signs if encode._is_latin(c)]
    draw = random.Random(5)
    texts = ["".join(draw.choice(latin if draw.random() < 0.4 else "abcES'' ,.\n") for _ in range(60)) for _ in range(2000)]
    texts += ["It's Über-10,50 € — “ça”...", "İ, Σ", "an <|endoftext|> mark", "a\xa0b\x85c", "", *signs]
    whole = [encode.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encode(texts)] == whole

    # The same word with other punctuation or in capitals is nothing new.
    encode(["Bread, butter."])
    known = len(encode.known)
    encode(["BREAD. Butter,"])
    assert len(encode.known) == known


def test_packing_keeps_every_token_in_gapless_sequences(documents):
    pieces = packing.tokenized_pieces(documents, packing.tokenizer_definition(), length=64, keep_ids=True)
    placed = packing.pack(pieces, length=64, most_open=8)
    by_sequence = defaultdict(list)
    for r in placed.collect():
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for parts in by_sequence.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    assert packing.packed_ids(placed).count() == len(by_sequence)


def test_the_mix_takes_no_word_more_than_twice(documents):
    rows = mixing.mix_plan(documents).collect()
    assert len(rows) == documents.count() and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_plan(documents).collect()))


def test_the_slots_of_a_large_mix_are_spread_over_tasks(spark):
    sources = spark.createDataFrame([(1, 25_600_000, 3.2e7, 200_000), (2, 12_800_000, 1.28e7, 100_000)],
                                    "source_no int, source_size long, target double, blocks long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = mixing._taken_blocks(sources).groupBy(F.spark_partition_id()).agg(F.sum("times").alias("slots")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) > 1 and abs(sum(t.slots for t in tasks) - 350_000) <= 2


def test_archives_give_back_every_page_from_any_split(spark):
    inner = "<p>" + "x" * 3000
    pages = [(1, "http://a/ b\r\n", inner), (2, None, inner), (3, "http://ü", inner), (4, "", None), (5, "u", "é" * 600), (None, "n", "short"), (5, "u", "é" * 600)]
    rng = random.Random(1)
    pages += [(i, f"http://h/{i}", "".join(rng.choices("abcdefgh\r\n ", k=4000))) for i in range(10, 60)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = tempfile.mkdtemp() + "/archives"
    warc.write_warc(df.coalesce(1), path)
    whole = warc.read_warc(spark, path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        found = warc.read_warc(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert Counter(map(str, found)) == Counter(map(str, whole.collect()))
    kinds = {(r.page_id, r.record_type, r.refers_to) for r in found if r.page_id in (1, 2, 3)}
    assert kinds == {(1, "revisit", 3), (2, "revisit", 3), (3, "response", None)}
    assert Counter(r.payload_digest for r in found) == Counter(hashlib.sha1((h or "").encode()).hexdigest() for _, _, h in pages)


def test_a_record_that_holds_the_gzip_magic_is_put_together():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 40\r\n\r\n" + b"h\r\n\r\n" + warc.MAGIC * 3 + b"tail" * 4
    pack = zlib.compressobj(0, zlib.DEFLATED, 31)  # stored, so the magic stands in the file
    pieces = (pack.compress(record) + pack.flush()).split(warc.MAGIC)[1:]
    assert len(pieces) == 4
    one = warc._Range("f", 0)
    assert sum((one.add(p) for p in pieces), [])[0][9].startswith(warc.MAGIC)
    left, right = warc._Range("f", 0), warc._Range("f", 9)  # a border between the second and third piece
    rests = sum((left.add(p) for p in pieces[:2]), []) + left.close() + sum((right.add(p) for p in pieces[2:]), []) + right.close()
    joined = list(warc._join_rests(iter([warc._frame(rests)])))[0]
    assert joined["payload"][0].startswith(warc.MAGIC)


def test_token_counts_equal_the_tokenizer():
    from tokenizers import Tokenizer, models

    rng = random.Random(2)
    entries = sorted({"▁"} | {"▁" * rng.randint(0, 1) + "".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60)} - {"c"})
    vocabulary = [(e, -float(rng.randint(1, 6))) for e in entries]  # whole numbers, so ties are common
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], 0, False))
    counter = tokencounts.TokenCounter([("<unk>", 0.0), *vocabulary])
    texts = ["".join(rng.choices("aabbcd ", k=rng.randint(1, 40))) for _ in range(400)]
    assert [counter(t) for t in texts] == [len(tokenizer.encode("▁" + t.replace(" ", "▁")).ids) for t in texts]


def test_licence_phrases_and_notices(spark):
    texts = ["x MIT\nLicense, mit license", "Licensed under the Apache License, Version 2.0.", "mit der license", None,
             "a " * 100 + "CC BY" + " b" * 50, "gnu general public"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.labels) for r in licenses.find_licences(df).collect()}
    assert found == {0: (5, 2, 1, 3, "mit"), 1: (8, 1, 3, 3, "apache"), 2: (3, 0, None, None, ""), 3: (0, 0, None, None, ""),
                     4: (152, 1, 100, 100, "cc-by"), 5: (3, 0, None, None, "")}


def test_further_licences_and_templates_of_any_length(spark):
    long = " ".join(f"Clause{i}," for i in range(300))
    texts = ["subject to the GNU Lesser General Public License", "Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
             "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee", "CC0 1.0 Universal",
             "a " * 500 + long + " b" * 500, "a " * 500 + long[:1500]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.find_licences(df).collect()} == {0: "lgpl", 1: "mpl", 2: "isc", 3: "cc0", 4: "", 5: ""}
    own = licenses.find_licences(df, phrases={}, notices={long: "own"}).collect()
    assert {r.doc_id: r.labels for r in own} == {i: "own" if i == 4 else "" for i in range(6)}


def test_fingerprints_estimate_similarity(spark):
    words = [f"w{i}" for i in range(600)]
    df = spark.createDataFrame([(" ".join(words), " ".join(words[:500] + ["v"] * 100)), ("", None), ("a b", "a b")], "a string, b string")
    both = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df, "a", "x"), "b", "y")
    likeness = [r[0] for r in both.select(fingerprints.likeness("x", "y")).collect()]
    assert likeness[0] == pytest.approx(496 / 601, abs=0.12) and likeness[1:] == [1.0, 1.0]


def test_texts_without_id_whose_short_hashes_are_equal_are_all_kept(spark):
    texts = spark.range(300_000).select(F.concat(F.lit("text "), "id").alias("text"))
    pair = texts.groupBy(F.hash("text")).agg(F.collect_list("text").alias("texts")).where("size(texts) > 1").first().texts
    df = spark.createDataFrame([(None, t, "a") for t in pair], "doc_id long, text string, source string")
    assert {r.text for r in fingerprints.with_edited_texts(df).collect()} == set(pair)
    assert {r.text for r in similar.one_per_component(df).collect()} == set(pair)


def test_neighbours_reach_nine_tenths_of_the_exact_ones(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((20, 16))
    vectors = np.float32(centres[rng.integers(0, 20, 1500)] + 0.3 * rng.standard_normal((1500, 16)))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9050, [0.0] * 16), (9100, [float("nan")] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = defaultdict(set)
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0).collect():
        found[r.query_id].add(r.vec_id)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for q in range(0, 1500, 50):
        order = np.argsort(-(unit @ unit[q]))
        hits += len(found[q] & set(order[order != q][:5].tolist()))
    assert set(found) == set(range(0, 1500, 50)) and hits >= 0.9 * 150


def test_toxic_texts_are_told_apart_also_with_inserted_characters(spark):
    rng = random.Random(6)
    calm, rude = [f"{a}{b}" for a in ("lo", "ra", "mi", "tu") for b in ("ven", "sal", "por", "den")], ["blorkface", "snarfhead"]  # invented insults
    rows = []
    for i in range(400):
        words = rng.choices(calm, k=30)
        if i % 4 == 0:
            words[rng.randrange(30)] = rng.choice(rude)
        rows.append((" ".join(words), int(i % 4 == 0)))
    model = toxicity.train(spark.createDataFrame(rows[:300], "text string, toxic int"))
    scores = model.scorer()([t for t, _ in rows[300:]])
    assert np.mean((scores >= 0.5) == [y for _, y in rows[300:]]) > 0.95
    calm_text = " ".join(calm)
    plain, altered, none = model.scorer()([calm_text, calm_text + " blorkxface", None])
    assert plain < altered and none < 0.5


def test_disguised_insults_are_found_though_training_had_only_plain_ones(spark):
    rng = random.Random(8)
    calm = [a + b + c for a in ("lo", "ra", "mi", "tu") for b in ("ven", "sal", "por", "den") for c in ("", "ta", "is")]
    rude = ["blorkface", "snarfhead", "grubwit"]  # invented insults, disguised on purpose below

    def text(*insults):
        words = rng.choices(calm, k=40)
        for insult in insults:
            words.insert(rng.randrange(40), insult)
        return " ".join(words)

    rows = [(text(*rng.choices(rude, k=2)) if i % 4 == 0 else text(), int(i % 4 == 0)) for i in range(400)]
    score = toxicity.train(spark.createDataFrame(rows, "text string, toxic int")).scorer()
    disguises = [" ".join, "x".join, "xq".join, " x ".join, ". ".join, lambda w: w[:3] + "zz" + w[3:], lambda w: w[0] + "k" + w[1:]]
    for disguise in disguises:
        assert (score([text(disguise(a), disguise(b)) for a in rude for b in rude]) >= 0.5).all()
    assert (score([text() for _ in range(50)] + [text("a b c d e f g"), text("x".join("loventa"))]) < 0.5).all()


def test_ordinary_words_that_hold_the_letters_of_an_insult_are_harmless(spark):
    rows = [(f"the report is {w} and clear today", 0) for w in ("calm", "short", "plain", "kind")] * 30
    rows += [(f"you are an {w} and clear today", 1) for w in ("idiot", "idiot")] * 20
    score = toxicity.train(spark.createDataFrame(rows, "text string, toxic int")).scorer()
    harmless, rude, disguised = score(["the report is idiomatic and clear today", "you are an idiot and clear today",
                                       "you are an ixdxixoxt and clear today"])
    assert harmless < 0.5 <= min(rude, disguised)


def test_a_component_with_a_row_without_id_is_named_by_its_smallest_id(spark):
    text = " ".join(map(str, range(50)))
    found = similar.components(spark.createDataFrame([(None, text), (7, text), (5, text + " x")], "doc_id long, text string"))
    assert {r.component.doc_id for r in found.collect()} == {5}


@pytest.mark.parametrize("split", [300, 2_000, 1 << 20])
def test_a_damaged_record_costs_no_other_one(spark, split):
    rng = random.Random(4)
    pages = [(i, f"http://x/{i}", "".join(rng.choices("abcdefgh <>", k=900))) for i in range(8)]
    folder = tempfile.mkdtemp(prefix="starloom-warc-")
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), folder + "/whole")
    name = next(p for p in Path(folder, "whole").iterdir() if p.name.startswith("part-"))
    data = name.read_bytes()
    starts = [m.start() for m in re.finditer(re.escape(warc.MAGIC), data) if warc._starts_record(data[m.start():])]
    assert len(starts) == 8
    cut = (starts[1] + starts[2]) // 2  # the second record loses its second half
    Path(folder, "cut").mkdir()
    Path(folder, "cut", name.name).write_bytes(data[:cut] + data[starts[2]:])
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        found = sorted(r.page_id for r in warc.read_warc(spark, folder + "/cut").collect())
        damaged = int(re.search(rb"page:(\d+)", warc._decode(data[starts[1]:starts[2]])[0])[1])
        assert found == [i for i in range(8) if i != damaged]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_edited_texts_end_with_the_start_of_the_next_document(documents):
    rows = [(i, t or "") for i, t in _rows(documents)]
    order = [r.doc_id for r in fingerprints.with_edited_texts(documents).select("doc_id", "place").distinct().orderBy("place").collect()]
    assert order == sorted(order)
    known = [i for i, _ in dict.fromkeys(rows) if i is not None]
    following = dict(zip(sorted(known), sorted(known)[1:]))  # the last one is followed by rows without an id
    texts = dict(rows)
    expected = Counter()
    for doc_id, text in rows:
        if doc_id in following:
            borrowed = len(text) // 4
            expected[doc_id, text[:len(text) - borrowed] + texts[following[doc_id]][:borrowed]] += 1
    found = Counter((r.doc_id, r.edited) for r in fingerprints.with_edited_texts(documents).collect() if r.doc_id in following)
    assert found == expected and len(found) > 60


def test_a_mix_of_many_blocks_is_joined_by_sorting(spark):
    texts = spark.range(50).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), F.lit(200)).alias("text"), F.lit("a").alias("source"))
    plan = mixing.mix_plan(texts)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [source_no" in plan


def test_a_filter_on_what_is_left_cuts_every_text_once(documents):
    left = repeats.remove_repeats(documents).where("kept.n_removed = 0 or length(kept.kept_text) > 0").select("doc_id", "kept.kept_text")
    assert left._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_the_words_of_a_short_notice_must_stand_in_order(spark):
    texts = ["The public needs no license to watch the solar eclipse.", "under the Eclipse Public License, v. 2.0",
             "the license that MIT released under seal"]
    found = licenses.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.labels, r.score, r.first_word) for r in found} == {0: ("", 0, None), 1: ("epl", 1, None), 2: ("", 0, None)}


def test_repeated_vector_ids_count_once(spark):
    vectors = [(0, [1.0, 0.0]), (1, [1.0, 0.1]), (2, [1.0, 0.2]), (3, [0.0, 1.0]), (2, [5.0, 1.0])]
    df = spark.createDataFrame(vectors + vectors, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") == 0, k=5).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(1, 1), (2, 2), (3, 3)]
