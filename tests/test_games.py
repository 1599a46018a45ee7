"""Laws and worked examples of the jobs on how each game does. All records are made up for the tests."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playlens.operators import games as op
from playlens.operators import graph as g
from playlens.plans import activity, catalog, games, logs, streams
from playlens.sources.tables import read_table

RECORDS = "seq BIGINT, received_at TIMESTAMP, user STRING, game STRING, behavior STRING, duration DOUBLE"


def _at(month, day=1):
    return dt.datetime(2018, month, day, tzinfo=dt.timezone.utc)


def test_retention_example(spark):
    rows = [(1, _at(3), "u1", "G", "play", 1.0), (2, _at(5), "u1", "G", "play", 1.0), (3, _at(4), "u2", "G", "play", 1.0),
            (4, _at(4, 9), "u2", "G", "play", 2.0), (5, _at(5), "u2", "G", "purchase", 1.0)]
    found = sorted(map(tuple, op.game_retention(spark.createDataFrame(rows, RECORDS)).collect()))
    assert found == [("G", 0, 2, 2, 1.0), ("G", 1, 2, 0, 0.0), ("G", 2, 1, 1, 1.0)]


def test_sales_by_price_example(spark):
    listings = spark.createDataFrame(
        [("G", "10", "10", 1, _at(2)), ("G", "5", "10", 2, _at(3)), ("G", "10", "10", 4, _at(4)), ("G", "1", "10", 3, _at(4)), ("H", "1", None, 5, _at(9))],
        "name STRING, price STRING, original_price STRING, line_no BIGINT, received_at TIMESTAMP")
    bought = spark.createDataFrame([("G", _at(1)), ("G", _at(2)), ("G", _at(3)), ("G", _at(3, 31)), ("G", _at(4)), ("X", _at(4))],
                                   "game STRING, received_at TIMESTAMP")
    found = sorted(map(tuple, op.discount_sales(listings, bought, F.lit(_at(4, 11))).collect()))
    assert found == [("G", 2, 2, 1, 31.0, 38.0), ("H", 0, 0, 0, 0.0, 0.0)]


def test_suggestions_example(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 1), (2, 4), (3, 4), (3, 5), (3, 4), (5, 5)], "src BIGINT, dst BIGINT")
    found = sorted(map(tuple, g.follow_suggestions(edges).collect()))
    assert found == [(1, 1, 4, 2), (1, 2, 5, 1), (2, 1, 3, 1)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_feed_quality_adds_up(spark, data_root, sf):
    base = f"{data_root}/{sf}"
    found = logs.feed_quality(spark, base).collect()
    assert len({(r.feed, r.day) for r in found}) == len(found)
    of = {"catalog_feed": catalog.ingest_catalog, "activity_feed": activity.ingest_activity, "comment_feed": logs.ingest_comments,
          "click_feed": logs.ingest_clicks, "film_feed": streams.ingest_film_ratings}
    for feed, job in of.items():
        rows = [r for r in found if r.feed == feed]
        table = read_table(spark, base, feed)
        key = table.columns[0]
        values = table.join(job(spark, base).select(key), key).select(F.xxhash64("value")).collect()
        assert sum(r.lines for r in rows) == table.count()
        assert sum(r.lines - r.rejected for r in rows) == len(values)
        assert sum(r.repeated for r in rows) == len(values) - len(set(values))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_overview_agrees_with_its_sources(spark, data_root, sf):
    base = f"{data_root}/{sf}"
    found = {r.game: r for r in games.game_overview(spark, base).collect()}
    assert None not in found and "" not in found
    sales = {r.game: r.sales for r in activity.game_sales(spark, base).collect() if r.game}
    hours = {r.game: r.total_hours for r in activity.playtime_stats(spark, base).collect() if r.game}
    comments = {r.game: r.comments for r in logs.comment_counts(spark, base).collect() if r.game}
    tags = {}
    for r in catalog.explode_tags(spark, base).collect():
        tags.setdefault(r.name, set()).add(r.tag)
    reviews = [(r.name, r.voted_up) for r in read_table(spark, base, "api_reviews").select("game.name", "voted_up").collect() if r.name]
    counts, up = Counter(name for name, _ in reviews), Counter(name for name, vote in reviews if vote)
    votes = Counter(name for name, vote in reviews if vote is not None)
    names = {r.name for r in catalog.dedup_games(spark, base).collect()}
    assert set(found) == names | set(sales) | set(hours) | set(comments) | set(counts)
    for name, r in found.items():
        assert (r.purchases, r.comments, r.reviews) == (sales.get(name, 0), comments.get(name, 0), counts[name])
        assert r.hours == pytest.approx(hours.get(name, 0.0)) and (r.players > 0) == (name in hours)
        assert r.tags == sorted(tags.get(name, ()))
        assert r.positive_share == (up[name] / votes[name] if votes[name] else None)
