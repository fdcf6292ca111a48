"""One standard spelling for every city, taken from the location table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.folding import folded_name
from starloom.operators.joins import broadcast_if_small


def standard_names(stg_geolocation: DataFrame) -> DataFrame:
    """Per zip prefix the folded city name of most of its locations, of equals the smallest.

    Exact repeated locations count once. Names are counted as spelt before they are
    folded, so few of them reach Python.
    """
    spelt = (stg_geolocation.distinct().groupBy("geolocation_zip_code_prefix", "geolocation_city")
             .agg(F.count(F.lit(1)).alias("n")))
    names = (spelt.select(F.col("geolocation_zip_code_prefix").alias("zip"), folded_name("geolocation_city").alias("name"), "n")
             .where("name is not null").groupBy("zip", "name").agg(F.sum("n").alias("n")))
    return names.groupBy("zip").agg(F.min(F.struct((-F.col("n")).alias("n"), "name"))["name"].alias("standard"))


def standard_city_names(stg_customers: DataFrame, stg_sellers: DataFrame, stg_geolocation: DataFrame) -> DataFrame:
    """Every customer and seller with the standard name of its city, and whether its own name differs.

    An address whose zip prefix has no location keeps its own folded name.
    """
    addresses = [df.select(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id"), F.col(f"{kind}_city").alias("city"),
                           F.col(f"{kind}_zip_code_prefix").alias("zip"))
                 for kind, df in (("customer", stg_customers), ("seller", stg_sellers))]
    rows = (addresses[0].unionByName(addresses[1]).withColumn("own", folded_name("city"))
            .join(broadcast_if_small(standard_names(stg_geolocation)), "zip", "left"))
    standard = F.coalesce("standard", "own")
    return rows.select("kind", "id", "city", standard.alias("standard_city"),
                       F.coalesce(F.col("own") != standard, F.lit(False)).alias("differs"))
