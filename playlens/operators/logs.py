"""Comment and click logs: blocklists, per-game comment counts, daily click counters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.calendar import utc_date_of
from playlens.sources.feeds import referrer_host

# Users whose comments are removed by default (exact text).
DEFAULT_BLOCKLIST = ["150000000", "150000007"]


def blocklist_table(spark: SparkSession, users: list[str] = DEFAULT_BLOCKLIST) -> DataFrame:
    """The blocklist as a one-column table of user ids."""
    return spark.createDataFrame([(u,) for u in users], "user STRING")


BROADCAST_LIMIT_ROWS = 1_000_000


def drop_blocklisted(records: DataFrame, blocked: DataFrame, key: str = "user",
                     broadcast_limit: int = BROADCAST_LIMIT_ROWS) -> DataFrame:
    """Records whose ``key`` is not on the blocklist (exact match).

    The blocklist is a static table of user ids maintained by hand. It is
    counted first: up to ``broadcast_limit`` ids it is broadcast (no shuffle
    of the records, and it works against a stream); a larger list is joined
    with a regular shuffle join instead.
    """
    ids = blocked.select(key).distinct()
    if ids.count() <= broadcast_limit:
        ids = F.broadcast(ids)
    return records.join(ids, key, "left_anti")


def comment_counts(comments: DataFrame) -> DataFrame:
    """Comment records per game (valid on a stream in complete mode)."""
    return comments.groupBy("game").agg(F.count(F.lit(1)).alias("comments"))


def feed_quality(lines: DataFrame) -> DataFrame:
    """Per feed and UTC day of receipt: all lines, rejected ones, and accepted ones that an earlier line equals.

    ``lines`` has ``feed, line_no, received_at, value, reason``. A day's
    repeated lines are its accepted ones without the values that first occur
    on it, so lines never have to meet their copies.
    """
    rows = lines.withColumn("day", utc_date_of(F.col("received_at")))
    firsts = rows.filter(F.col("reason").isNull()).groupBy("feed", "value").agg(F.min(F.struct("line_no", "day")).alias("first"))
    new = firsts.groupBy("feed", F.col("first.day").alias("day")).agg(F.count(F.lit(1)).alias("new"))
    days = rows.groupBy("feed", "day").agg(F.count(F.lit(1)).alias("lines"), F.count("reason").alias("rejected"))
    repeated = F.col("lines") - F.col("rejected") - F.coalesce("new", F.lit(0))
    return days.join(new, ["feed", "day"], "left").select("feed", "day", "lines", "rejected", repeated.alias("repeated"))


def with_day(clicks: DataFrame) -> DataFrame:
    """Adds the UTC event day of each click."""
    return clicks.withColumn("day", utc_date_of(F.col("event_time")))


def daily_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per UTC event day and course, with the counter row key ``yyyyMMdd_course``."""
    counts = with_day(clicks).groupBy("day", "course_id").agg(F.count(F.lit(1)).alias("clicks"))
    return counts.select(
        "day", "course_id",
        F.concat(F.date_format("day", "yyyyMMdd"), F.lit("_"), F.col("course_id").cast("string")).alias("row_key"),
        "clicks",
    )


def referred_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks that came from another site, with the referring host."""
    return clicks.withColumn("host", referrer_host(F.col("referrer"))).filter(F.col("host").isNotNull())


def daily_referrer_clicks(referred: DataFrame) -> DataFrame:
    """Clicks per UTC day, referring host and course, with the counter row key ``yyyyMMdd_host_course``."""
    counts = with_day(referred).groupBy("day", "host", "course_id").agg(F.count(F.lit(1)).alias("clicks"))
    return counts.select(
        "day", "host", "course_id",
        F.concat_ws("_", F.date_format("day", "yyyyMMdd"), F.col("host"), F.col("course_id").cast("string"))
        .alias("row_key"),
        "clicks",
    )


def lookup_counters(counters: DataFrame, keys: DataFrame, key_cols: list[str], value: str = "clicks") -> DataFrame:
    """The counter value for every requested key, 0 for keys never counted."""
    return keys.join(counters.select(*key_cols, value), key_cols, "left").select(
        *key_cols, F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value)
    )


def day_course_keys(spark: SparkSession, first_day: str, last_day: str, courses: int) -> DataFrame:
    """Every (day, course_id) pair of a day range and course ids 1..courses, generated from one range."""
    days = (dt.date.fromisoformat(last_day) - dt.date.fromisoformat(first_day)).days + 1
    keys = spark.range(days * courses)
    return keys.select(
        F.date_add(F.to_date(F.lit(first_day)), (F.col("id") / courses).cast("int")).alias("day"),
        (F.col("id") % courses + 1).cast("int").alias("course_id"),
    )
