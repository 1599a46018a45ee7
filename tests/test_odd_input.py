"""Valid rows survive fields of an unexpected kind, dates out of range and tables stored as folders."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from playlens.functions.calendar import is_calendar_month_start
from playlens.functions.text import decimal_or_null, python_literal_to_json
from playlens.operators.catalog import expand_game_detail
from playlens.plans import activity, catalog, logs, streams
from playlens.sinks.files import read_csv, write_csv
from playlens.sources.tables import FEED_SCHEMA, read_table


def test_detail_keeps_the_game_when_one_field_is_of_another_kind(spark):
    rows = [("a", '{"user_tags": "", "support_tags": ["x"], "user_reviews": "", "reviewsChart": ""}'),
            ("b", "{'user_tags': ['x, None, y', None], 'support_tags': [1], 'user_reviews': {'k': True}}"),
            ("c", "[1]"), ("d", '{"user_tags": ["cut')]
    found = {r.name: r for r in expand_game_detail(spark.createDataFrame(rows, "name string, game_detail string")).collect()}
    assert set(found) == {"a", "b"}
    assert (found["a"].user_tags, found["a"].support_tags, found["a"].user_reviews) == (None, ["x"], None)
    assert (found["b"].user_tags, found["b"].support_tags, found["b"].user_reviews) == (["x, None, y", None], ["1"], {"k": "true"})


def test_dates_out_of_range_are_no_month_starts(spark):
    times = spark.createDataFrame([(1483228800,), (1483228800000000,), (-(1 << 62),), (None,)], "t bigint")
    assert [r.t for r in times.filter(is_calendar_month_start(F.col("t"))).collect()] == [1483228800]


def test_line_end_after_a_number_is_no_number(spark):
    rows = spark.createDataFrame([("1.5",), ("1.5\r",), ("1.5\n",)], "v string")
    assert [r[0] for r in rows.select(decimal_or_null(F.col("v"))).collect()] == [1.5, None, None]


def test_words_in_quotes_stay(spark):
    text = """{'a': None, "b": 'it\\'s, None,', 'c': [True, False]}"""
    found = spark.range(1).select(python_literal_to_json(F.lit(text))).first()[0]
    assert found == """{'a': null, "b": 'it\\'s, None,', 'c': [true, false]}"""


def test_csv_keeps_empty_text_and_line_breaks(spark, scratch_dir):
    rows = [(1, ""), (2, None), (3, "a\nb"), (4, 'q",x')]
    write_csv(spark.createDataFrame(rows, "k int, v string"), f"{scratch_dir}/t", header=True)
    assert sorted(tuple(r) for r in read_csv(spark, f"{scratch_dir}/t", "k int, v string").collect()) == rows


def test_leaderboard_of_an_empty_feed_is_empty(spark, scratch_dir):
    spark.createDataFrame([], FEED_SCHEMA).write.parquet(f"{scratch_dir}/catalog_feed.parquet")
    assert catalog.monthly_leaderboard(spark, scratch_dir).count() == 0


@pytest.mark.parametrize(("table", "stream", "batch"), [
    ("activity_feed", streams.activity_stream_sales, activity.game_sales),
    ("comment_feed", streams.comment_stream, logs.comment_counts),
    ("catalog_feed", streams.catalog_tag_stream, catalog.tag_counts),
])
def test_streams_read_tables_stored_as_folders(spark, sf0001, scratch_dir, table, stream, batch):
    read_table(spark, sf0001, table).repartition(3).write.parquet(f"{scratch_dir}/{table}.parquet")
    found = sorted(tuple(r) for r in stream(spark, scratch_dir).collect())
    assert found and found == sorted(tuple(r) for r in batch(spark, scratch_dir).collect())


def test_csv_keeps_every_text(spark, scratch_dir):
    texts = ["\\N", "N", "\\", '"', '""', "", " ", " a ", "a,b", "null", "\t", "é", None]
    rows = list(enumerate(texts))
    write_csv(spark.createDataFrame(rows, "k int, v string"), f"{scratch_dir}/t", header=True)
    assert sorted(tuple(r) for r in read_csv(spark, f"{scratch_dir}/t", "k int, v string").collect()) == rows
