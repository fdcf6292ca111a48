"""Quoted records that span lines against reading the text character by character."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from starloom import queries
from starloom.schemas import RAW_TABLES
from starloom.sources import landing, records


def read_by_character(text: str) -> list[list[str | None]] | None:
    """Records of a quoted CSV text, or None if a quote never closes or text follows a closing one."""
    found, fields, i = [], [], 0
    while i < len(text):
        if not fields and text[i] == "\n":
            i += 1
            continue
        value = ""
        if text[i] == '"':
            i += 1
            while text[i:i + 1] != '"' or text[i:i + 2] == '""':
                if i >= len(text):
                    return None
                step = 2 if text[i] == '"' else 1
                value, i = value + text[i], i + step
            i += 1
            if text[i:i + 1] not in (",", "\n", ""):
                return None
        else:
            while text[i:i + 1] not in (",", "\n", ""):
                value, i = value + text[i], i + 1
        fields.append(value or None)
        if text[i:i + 1] != ",":
            found, fields = [*found, fields], []
        elif i + 1 == len(text):
            found, fields = [*found, [*fields, None]], []
        elif text[i + 1] == "\n":
            found, fields, i = [*found, [*fields, None]], [], i + 1
        i += 1
    return found


def valid_files(lines: list[tuple]) -> Counter:
    files, widths = {}, {t.export: t.width for t in RAW_TABLES}
    for path, line_no, line in sorted(lines):
        files.setdefault(path, []).extend([line] if line_no > 1 else [])
    accepted = Counter()
    for path, texts in files.items():
        read = read_by_character("\n".join(texts))
        if read is not None and all(len(r) == widths.get(path.split("/")[-2]) for r in read):
            accepted.update((path, n + 1, tuple(r)) for n, r in enumerate(read))
    return accepted


def found_records(df) -> Counter:
    return Counter((r.path, r.record_no, tuple(r.fields)) for r in df.collect())


@pytest.mark.parametrize("block_lines", [3, records.BLOCK_LINES])
def test_records_are_those_read_by_character(spark, block_lines):
    rng = random.Random(block_lines)
    fields = ["a", "", 'b"c', '"x,y"', '"p\nq"', '"say ""hi"""', '"\n\n"', '"NA"', "é ", '""']
    lines = []
    for n in range(60):
        text = "\n".join(rng.choice(["", ",".join(rng.choices(fields, k=2))]) for _ in range(rng.randint(0, 9)))
        if n % 4 == 0:  # a few damaged files, made up for the test
            at = rng.randint(0, len(text))
            text = text[:at] + rng.choice(['"', ",", '"x', "\n"]) + text[at:]
        path = f"landing/product_category_name_translation/f_{n:03}.csv"
        lines += [(path, i + 1, line) for i, line in enumerate(["header", *text.split("\n")])]
    df = spark.createDataFrame(lines, landing.LINE_COLUMNS).repartition(5)
    accepted, rejected = records.parse_valid_files(df, block_lines)
    expected = valid_files(lines)
    assert found_records(accepted) == expected and len(expected) > 50
    bad = [r.path for r in rejected.collect()]
    assert len(bad) == len(set(bad)) > 3 and not {p for p, _, _ in expected} & set(bad)


def test_a_very_long_field_and_an_unknown_export(spark):
    lines = [("landing/product_category_name_translation/a.csv", 1, "h"),
             ("landing/product_category_name_translation/a.csv", 2, 'k,"' + '""x,' * 200_000 + '"'),
             ("landing/other/b.csv", 1, "h"), ("landing/other/b.csv", 2, "k,v")]
    accepted, rejected = records.parse_valid_files(spark.createDataFrame(lines, landing.LINE_COLUMNS))
    assert found_records(accepted) == {(lines[0][0], 1, ("k", '"x,' * 200_000)): 1}
    assert [tuple(r) for r in rejected.collect()] == [("landing/other/b.csv", "wrong number of fields")]


def test_stored_lines_load_as_read_by_character(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        lines = [tuple(r) for r in queries.landing_lines(spark, folder).select("path", "line_no", "line").collect()]
        assert found_records(queries.load_valid_files(spark, folder)) == valid_files(lines)


def reviews_one_by_one(lines: list[tuple]) -> tuple[dict, set]:
    """Good reviews by path and line, and the places of all other lines, from reading line by line."""
    start = re.compile("^ *[0-9a-f]{32} *, *[0-9a-f]{32} *(,|$)")
    good, unread, files = {}, set(), {}
    for path, line_no, line in sorted(lines):
        if "/order_reviews/" in path and line_no > 1:
            files.setdefault(path, []).append((line_no, line))
    for path, rows in files.items():
        i = 0
        while i < len(rows):
            j = i + 1
            if start.match(rows[i][1]):
                while "\n".join(x for _, x in rows[i:j]).count('"') % 2 and j < len(rows) and not start.match(rows[j][1]):
                    j += 1
                text = "\n".join(x for _, x in rows[i:j])
                read = read_by_character(text) if text.count('"') % 2 == 0 else None
                if read and len(read) == 1 and len(read[0]) <= 7:
                    values = [None if v in landing.NULL_TOKENS else v for v in read[0]]
                    good[path, rows[i][0]] = (*values, *[None] * (7 - len(values)))
                    i = j
                    continue
            unread.update((path, n) for n, _ in rows[i:j])
            i = j
    return good, unread


@pytest.mark.parametrize("block_lines", [2, records.BLOCK_LINES])
def test_reviews_keep_their_commas_and_line_breaks(spark, block_lines):
    ids = f"{'a' * 32},{'b' * 32}"
    made_up = [("landing/order_reviews/x.csv", i + 1, line) for i, line in enumerate([
        "header", "stray", f'{ids},5,"great, thanks","two', 'lines ""here""",2018-01-01,NA', f'{ids},1,"never closed',
        "more", f" {ids} ,4,odd \" quote,\"x\"", f'{ids},3,"t"x,"y"', f"{ids}" + ",1" * 6, "", f"{ids}", f'{ids},2,"open'])]
    two_files = [("more/" + p, n, x) if i % 2 else (p, n, x) for i, (p, n, x) in enumerate(made_up)]
    for lines in (made_up, two_files):
        good, unread = records.parse_reviews(spark.createDataFrame(lines, landing.LINE_COLUMNS), block_lines)
        expected_good, expected_unread = reviews_one_by_one(lines)
        assert {(r[0], r[1]): tuple(r)[2:] for r in good.collect()} == expected_good
        found = [(r.path, r.line_no) for r in unread.collect()]
        assert len(found) == len(set(found)) and set(found) == expected_unread


def test_stored_reviews_are_recovered(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        lines = [tuple(r) for r in queries.landing_lines(spark, folder).select("path", "line_no", "line").collect()]
        expected, _ = reviews_one_by_one(lines)
        found = [tuple(r) for r in queries.recover_quoted_reviews(spark, folder).collect()]
        assert len(found) == len(expected) > 0 and {r[:2]: r[2:] for r in found} == expected
