"""Top-seller ranks, urls to fetch again, and shortest decimals. All pages and responses are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from playlens.operators.activity import shortest_decimal

SHOP = "https://store.example.test"
EARLY, LATE = dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 2)
RESULTS = '<div id="search_resultsRows"><a href="a"><span class="title">A</span></a><a href="b"><span class="title">B</span></a></div>'
GAME = '<div class="apphub_OtherSiteInfo"><a href="https://community.example.test/app/1/">hub</a></div>'


def _store(spark, folder, pages, sellers, responses):
    for name, rows, last in (("store_pages", pages, "html"), ("topseller_pages", sellers, "html"), ("api_responses", responses, "body")):
        spark.createDataFrame([(SHOP + url, at, text) for url, at, text in rows],
                              f"url STRING, fetched_at TIMESTAMP, {last} STRING").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_shortest_decimals(spark):
    values = {2e23: "2.0E23", -2e23: "-2.0E23", 2500.0: "2500.0", 0.1: "0.1", 1.25e-7: "1.25E-7", 1.7976931348623157e308: "1.7976931348623157E308"}
    rows = spark.createDataFrame([(v,) for v in [*values, None]], "v DOUBLE").withColumn("text", shortest_decimal(F.col("v"))).collect()
    assert {r.v: r.text for r in rows} == values | {None: None}


def test_decimals_have_as_few_digits_as_possible(spark):
    rng = random.Random(6)
    values = [rng.uniform(1, 10) * 10.0 ** rng.randrange(-300, 300) for _ in range(20_000)] + [5e-324, 1.7976931348623157e308, 2e23]
    rows = spark.createDataFrame([(v,) for v in values], "v DOUBLE").withColumn("text", shortest_decimal(F.col("v"))).collect()

    def digits(text):
        return max(2, len(text.lower().split("e")[0].replace(".", "").strip("0")))

    assert all(float(r.text) == r.v and digits(r.text) == digits(repr(r.v)) for r in rows)
