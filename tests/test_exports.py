"""Landing exports written by hand, and what each load makes of them, value by value."""

from __future__ import annotations

import os
import tempfile

import pytest

from starloom import queries
from starloom.plans import jobs
from starloom.schemas import RAW_TABLES, export_table
from starloom.sources import landing

DEALS = [
    'm1,s1,d1,r1,2018-02-26 19:58:54,pet,online_medium,cat,,,,reseller,,0.0',
    'm2,s2,d1,r1,2018-05-08 20:17:59,car "parts",industry,"cat, wolf",,,,reseller,,0.0',  # one field too many
    'm2,s2,d1,r1,2018-05-08 20:17:59,car "parts",industry,eagle,TRUE,false,5,reseller,\t07,1.50',
    'm3,s3',
    '',
]
LEADS = ['q1,2018-02-01,p1,social', 'q2,2017-10-20,p1,NA', 'q2,2017-10-20,p1,NA', 'q3, 2018-03-22 ,p2,#N/A,x']


@pytest.fixture(scope="module")
def folder(spark):
    """Landing lines of all exports: the two above, and two rows for each other table."""
    rows = []
    for table in RAW_TABLES:
        texts = {"closed_deals": DEALS, "marketing_qualified_leads": LEADS}.get(
            table.export, [",".join(f" 0{i}\t" for _ in table.columns) for i in (1, 2)])
        path = f"landing/{table.export}/{table.export}_000.csv"
        rows += [(path, i + 1, line) for i, line in enumerate([",".join(table.columns), *texts])]
    root = tempfile.mkdtemp(prefix="starloom-exports-")
    spark.createDataFrame(rows, landing.LINE_COLUMNS).write.parquet(f"{root}/landing_lines.parquet")
    return root


def test_won_leads_load_with_their_values(spark, folder):
    loaded = queries.raw_closed_deals(spark, folder)
    assert loaded.columns == list(export_table("closed_deals").columns)
    assert sorted(map(tuple, loaded.collect())) == [
        ("m1", "s1", "d1", "r1", "2018-02-26 19:58:54", "pet", "online_medium", "cat", None, None, None, "reseller",
         None, "0.0"),
        ("m2", "s2", "d1", "r1", "2018-05-08 20:17:59", 'car "parts"', "industry", "eagle", "True", "False", "5.0",
         "reseller", "7.0", "1.5"),
        ("m3", "s3", *[None] * 12)]


def test_marketing_leads_load_with_their_values(spark, folder):
    loaded = queries.raw_marketing_qualified_leads(spark, folder)
    assert loaded.columns == ["mql_id", "first_contact_date", "landing_page_id", "origin"]
    assert sorted(map(tuple, loaded.collect()), key=str) == [
        ("q1", "2018-02-01", "p1", "social"), ("q2", "2017-10-20", "p1", None), ("q2", "2017-10-20", "p1", None)]


def test_cleaned_files_hold_the_rows_as_csv(spark, folder):
    written = [tuple(r) for r in queries.csv_write_clean(spark, folder).collect()]
    assert sorted(line for export, line in written if export == "closed_deals") == [
        "m1,s1,d1,r1,2018-02-26 19:58:54,pet,online_medium,cat,,,,reseller,,0.0",
        'm2,s2,d1,r1,2018-05-08 20:17:59,"car ""parts""",industry,eagle,True,False,5.0,reseller,7.0,1.5',
        "m3,s3,,,,,,,,,,,,"]
    assert sorted(line for export, line in written if export == "sellers") == ["1,1,1,1", "2,2,2,2"]
    assert len(written) == 3 + 3 + 2 * 9


def test_every_export_is_loaded(spark, folder):
    report = [tuple(r) for r in queries.ingest_all(spark, folder).collect()]
    assert report == [(t.name, {"closed_deals": 3, "marketing_qualified_leads": 3}.get(t.export, 2)) for t in RAW_TABLES]


def test_one_export_is_read_without_the_others(spark, folder):
    from pyspark.sql import functions as F

    path = f"{tempfile.mkdtemp(prefix='starloom-groups-')}/lines"
    lines = queries.landing_lines(spark, folder).repartitionByRange(11, "path").sortWithinPartitions("path")
    lines.write.parquet(path)  # a row group for every export
    mine = jobs.export_lines(spark.read.parquet(path), "orders").select(F.col("line"))
    mine.collect()
    plan = mine._jdf.queryExecution().executedPlan()
    assert "StringContains(path,/orders/)" in plan.toString()
    scan = plan.collectLeaves().apply(0)
    assert scan.metrics().apply("numOutputRows").value() == 3


def test_files_of_one_export_are_listed_alone(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="starloom-files-"), "landing")
    for export in ("orders", "sellers"):
        os.makedirs(f"{root}/{export}")
        with open(f"{root}/{export}/{export}_000.csv", "w") as f:
            f.write(f"id\n{export}\n")
    read = landing.read_landing_lines(spark, root, "orders")
    assert sorted(map(tuple, read.collect())) == [
        ("landing/orders/orders_000.csv", 1, "id"), ("landing/orders/orders_000.csv", 2, "orders")]
