"""City names, review words and the demand forecast, against plain Python over whole tables."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from starloom import queries
from starloom.operators.names import standard_city_names

WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain(text):
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M")).lower()


def plain_name(text):
    return text and WHITE_SPACE.sub(" ", plain(text)).strip(" ") or None


def test_every_address_gets_its_zip_prefix_name(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        votes = defaultdict(Counter)
        for row in set(map(tuple, queries.stg_geolocation(spark, folder).collect())):
            if plain_name(row[3]):
                votes[row[0]][plain_name(row[3])] += 1
        best = {zip_code: min(names, key=lambda n: (-names[n], n)) for zip_code, names in votes.items()}
        expected = Counter()
        for kind, query, columns in (("customer", queries.stg_customers, (0, 2, 3)), ("seller", queries.stg_sellers, (0, 1, 2))):
            for row in query(spark, folder).collect():
                key, zip_code, city = (row[i] for i in columns)
                standard = best.get(zip_code, plain_name(city))
                expected[kind, key, city, standard, plain_name(city) not in (None, standard)] += 1
        assert Counter(map(tuple, queries.standard_city_names(spark, folder).collect())) == expected


def test_names_differ_only_by_more_than_accents_case_and_spaces(spark):
    places = spark.createDataFrame(
        [("1", "a", "b", "São  Paulo", "SP"), ("1", "a", "b", "São  Paulo", "SP"), ("1", "c", "b", "sao paulo", "SP"),
         ("1", "d", "b", "Osasco", "SP"), ("2", "a", "b", "B", "X"), ("2", "a", "c", "a", "X"), ("3", "a", "b", " ", "X")],
        "geolocation_zip_code_prefix string, geolocation_lat string, geolocation_lng string, geolocation_city string, geolocation_state string")
    people = spark.createDataFrame([("p", "1", "SÃO PAULO "), ("q", "2", None), ("r", "3", "Ünna"), ("s", "1", "osasco")],
                                   "customer_id string, customer_zip_code_prefix string, customer_city string")
    none = spark.createDataFrame([], "seller_id string, seller_zip_code_prefix string, seller_city string")
    found = {r.id: (r.standard_city, r.differs) for r in standard_city_names(people, none, places).collect()}
    assert found == {"p": ("sao paulo", False), "q": ("a", False), "r": ("unna", False), "s": ("sao paulo", True)}


def test_every_word_of_reviews_is_scored(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        reviews = {tuple(r) for r in queries.stg_order_reviews(spark, folder).collect()}
        counts, low, total = Counter(), Counter(), []
        for review in reviews:
            if review[2] in set("12345") and review[4] is not None:
                is_low = review[2] in "12"
                total.append(is_low)
                letters = "".join(c if unicodedata.category(c)[0] == "L" else " " for c in plain(review[4]))
                for word in set(letters.split(" ")) - {""}:
                    counts[word] += 1
                    low[word] += is_low
        share = sum(total) / len(total)
        found = {r.word: tuple(r)[1:] for r in queries.review_word_scores(spark, folder).collect()}
        assert found.keys() == counts.keys() and len(found) > 50
        for word, n in counts.items():
            assert found[word] == pytest.approx((n, low[word], low[word] / n, low[word] / n / share))


def test_forecasts_are_about_as_good_as_the_recent_mean_or_better(spark, medium_dir):
    purchased = {r.order_id: r.order_purchase_timestamp.date() for r in queries.stg_orders(spark, medium_dir).collect()}
    end = max(purchased.values())
    categories = queries.sales.english_categories(
        queries.stg_products(spark, medium_dir), queries.stg_product_category_name_translation(spark, medium_dir))
    category = {r.product_id: r.category_english for r in categories.collect()}
    ahead, recent, known = Counter(), Counter(), set()
    for item in queries.stg_order_items(spark, medium_dir).collect():
        if item.order_id in purchased:
            days = (end - timedelta(days=27) - purchased[item.order_id]).days
            name = category.get(item.product_id)
            if days > 0:
                known.add(name)
                recent[name] += days <= 56
            else:
                ahead[name, -days // 7 + 1] += 1
    rows = queries.category_demand_forecast(spark, medium_dir).collect()
    assert sorted((str(r.category_english), r.week) for r in rows) == sorted((str(c), w) for c in known for w in range(1, 5))
    assert all(r.expected_items >= 0 for r in rows)
    error = sum((r.expected_items - ahead[r.category_english, r.week]) ** 2 for r in rows)
    naive = sum((recent[r.category_english] / 8 - ahead[r.category_english, r.week]) ** 2 for r in rows)
    assert error <= 1.05 * naive, (error, naive)
