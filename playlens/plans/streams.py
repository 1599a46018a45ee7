"""Streaming jobs run over a stored feed: the feed table is read as a file stream
until everything available is processed, then the job's final table is returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import logs
from playlens.session import run_dir
from playlens.sources.feeds import accepted, parse_activity
from playlens.sources.tables import read_table, stream_table
from playlens.streaming import jobs


def _paths(spark: SparkSession, job: str) -> tuple[str, str]:
    root = run_dir(spark, job)
    return f"{root}/out", f"{root}/checkpoint"


def catalog_tag_stream(spark: SparkSession, base: str) -> DataFrame:
    """Catalog feed as a stream: the final tag-count snapshot."""
    out, ck = _paths(spark, "catalog_stream")
    jobs.catalog_stream(stream_table(spark, base, "catalog_feed"), out, ck)
    return jobs.tag_snapshot(spark, out)


def catalog_rollup_stream(spark: SparkSession, base: str) -> DataFrame:
    """Catalog feed as a stream: the landed monthly bucket table of newly seen games."""
    out, ck = _paths(spark, "catalog_stream")
    jobs.catalog_stream(stream_table(spark, base, "catalog_feed"), out, ck)
    return jobs.landed_buckets(spark, out)


def activity_stream_sales(spark: SparkSession, base: str) -> DataFrame:
    """Activity feed as a stream: the final running purchase counts per game."""
    out, ck = _paths(spark, "activity_sales")
    jobs.activity_sales_stream(stream_table(spark, base, "activity_feed"), out, ck)
    return jobs.sales_snapshot(spark, out)


def activity_stream_playtime(spark: SparkSession, base: str) -> DataFrame:
    """Activity feed as a stream: playtime sum, count and mean per game for each micro-batch."""
    out, ck = _paths(spark, "activity_playtime")
    jobs.activity_playtime_stream(stream_table(spark, base, "activity_feed"), out, ck)
    return jobs.batch_playtimes(spark, out)


def most_played_game(spark: SparkSession, base: str) -> str | None:
    """The game with the most activity records (one name reaches the driver)."""
    records = accepted(parse_activity(read_table(spark, base, "activity_feed")))
    top = records.groupBy("game").count().orderBy(F.desc("count"), "game").limit(1).collect()
    return top[0]["game"] if top else None


def activity_stream_game_playtimes(spark: SparkSession, base: str, game: str | None = None) -> DataFrame:
    """Activity feed as a stream: every play record of one game (default: the most active game)."""
    game = game if game is not None else most_played_game(spark, base)
    out, ck = _paths(spark, "game_playtimes")
    jobs.game_playtimes_stream(stream_table(spark, base, "activity_feed"), game, out, ck)
    return spark.read.schema("seq BIGINT, user STRING, duration DOUBLE").parquet(f"{out}/playtimes")


def comment_stream(spark: SparkSession, base: str) -> DataFrame:
    """Comment feed as a file stream: final comment counts per game after the blocklist."""
    out, ck = _paths(spark, "comment_stream")
    jobs.comment_stream(stream_table(spark, base, "comment_feed"), logs.blocklist_table(spark), out, ck)
    return jobs.comment_snapshot(spark, out)


def click_stream_counters(spark: SparkSession, base: str) -> DataFrame:
    """Click feed as a stream: final day-course counters summed from per-batch deltas."""
    out, ck = _paths(spark, "click_stream")
    jobs.click_stream(stream_table(spark, base, "click_feed"), out, ck)
    return jobs.course_counters(spark, out)


def click_stream_referrers(spark: SparkSession, base: str) -> DataFrame:
    """Click feed as a stream: final counters per day, referring host and course, summed from per-batch deltas."""
    out, ck = _paths(spark, "click_stream")
    jobs.click_stream(stream_table(spark, base, "click_feed"), out, ck)
    return jobs.referrer_counters(spark, out)


def click_batch_counts(spark: SparkSession, base: str) -> DataFrame:
    """Click feed as a stream: each micro-batch's own clicks per day and course, keyed by
    batch id (the per-minute click report of the continuously running job)."""
    out, ck = _paths(spark, "click_stream")
    jobs.click_stream(stream_table(spark, base, "click_feed"), out, ck)
    return jobs.batch_click_counts(spark, out)


def follow_component_stream(spark: SparkSession, base: str) -> DataFrame:
    """Follow lines as a stream: each player's component, kept up to date without solving the whole graph again."""
    out, ck = _paths(spark, "follow_stream")
    jobs.follow_stream(stream_table(spark, base, "follow_edges"), out, ck)
    return jobs.component_snapshot(spark, out)


def ingest_film_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Film feed as a file stream: the landed table of parsed ratings."""
    out, ck = _paths(spark, "film_stream")
    jobs.film_stream(stream_table(spark, base, "film_feed"), out, ck)
    return spark.read.schema("line_no BIGINT, star DOUBLE, bd STRING, quote STRING, title STRING").parquet(f"{out}/films")
