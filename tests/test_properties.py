"""Generated-value checks of the text rules against independent implementations.

Float and integer canonical text are compared with Python's own ``repr`` and
``int``; the typed conversions with DuckDB's parsing of the same texts.
"""

from __future__ import annotations

import random

import duckdb
from pyspark.sql import functions as F

from starloom.functions import conversions as conv
from starloom.sources.landing import float_text, int_text


def number_texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        value = rng.random() * 10 ** rng.randint(-4, 15)
        if value < 1e-4:
            value = 1e-4
        style = rng.randint(0, 4)
        if style == 0:
            text = repr(value)
        elif style == 1:
            text = f"{round(value, rng.randint(0, 6)):.{rng.randint(0, 8)}f}"
        elif style == 2:
            text = f"{value:.{rng.randint(1, 12)}e}"
        elif style == 3:
            text = str(rng.randint(0, 10 ** rng.randint(1, 12)))
        else:
            text = f" {round(value, 2)} "
        if rng.random() < 0.2:
            text = "-" + text.strip()
        texts.append(text)
    return texts


def test_float_text_equals_python_repr(spark):
    texts = number_texts(11, 4000)
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r.s: r.f for r in df.select("s", float_text(F.col("s")).alias("f")).collect()}
    bad = [(t, got[t], repr(float(t))) for t in texts
           if abs(float(t)) < 1e16 and got[t] != repr(float(t))]
    assert not bad, bad[:5]


def test_int_text_equals_python_int(spark):
    rng = random.Random(3)
    texts = [rng.choice(["", "+", "-"]) + "0" * rng.randint(0, 3) + str(rng.randint(0, 10 ** 17))
             for _ in range(2000)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r.s: r.i for r in df.select("s", int_text(F.col("s")).alias("i")).collect()}
    assert all(got[t] == str(int(t)) for t in texts)


def timestamp_texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        y, mo, d = rng.randint(2016, 2018), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, s = rng.randint(0, 24), rng.randint(0, 60), rng.randint(0, 60)
        pad = rng.random() < 0.7
        date = f"{y}-{mo:02d}-{d:02d}" if pad else f"{y}-{mo}-{d}"
        clock = f"{h:02d}:{mi:02d}:{s:02d}" if pad else f"{h}:{mi}:{s}"
        sep = rng.choice([" ", " ", "  ", "\t", "T"])
        texts.append(rng.choice(["", " "]) + date + sep + clock + rng.choice(["", " ", ".5"]))
    return texts


def test_safe_timestamp_parsing_matches_duckdb(spark):
    texts = timestamp_texts(5, 3000)
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r.s: r.t for r in df.select("s", conv.parse_timestamp_safe(F.col("s")).alias("t")).collect()}
    con = duckdb.connect()
    con.execute("create table t(s varchar)")
    con.executemany("insert into t values (?)", [(t,) for t in texts])
    expected = dict(con.execute(f"select s, {conv.parse_timestamp_safe_sql('s')} from t").fetchall())
    assert all(got[t] == expected[t] for t in texts)
    assert sum(v is not None for v in got.values()) > 1000


def test_decimal_validity_matches_duckdb(spark):
    texts = number_texts(8, 2000) + ["1e-05", "12f", "1,5", ".5", "5.", "+.5e3", "--1", "1e", ""]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r.s: r.ok for r in df.select("s", conv.is_decimal_text(F.col("s")).alias("ok")).collect()}
    con = duckdb.connect()
    con.execute("create table t(s varchar)")
    con.executemany("insert into t values (?)", [(t,) for t in texts])
    expected = dict(con.execute(
        "select s, regexp_full_match(s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        "and try_cast(s as decimal(38, 9)) is not null from t").fetchall())
    assert all(bool(got[t]) == bool(expected[t]) for t in texts)
