"""Comment, click and film-rating feed jobs (batch forms of the streaming jobs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import logs
from playlens.session import run_dir
from playlens.sinks.files import write_parquet
from playlens.sources.feeds import accepted, parse_activity, parse_catalog, parse_clicks, parse_comments, parse_films, rejects
from playlens.sources.tables import read_table

COMMENT_RECORDS_SQL = r"""
WITH parts AS (
  SELECT line_no, value,
         regexp_extract(value, '^([^,]*),([^,]*),([^,]*),(.*)$', ['u', 'g', 't', 'c'], 's') AS m
  FROM comment_feed
), records AS (
  SELECT line_no, m.u AS "user", m.g AS game, m.t AS comment_time,
         try_strptime(m.t, '%Y-%m-%d')::DATE AS comment_date, m.c AS comment
  FROM parts WHERE value IS NOT NULL AND regexp_matches(value, '^[^,]*,[^,]*,[^,]*,', 's') AND m.g <> ''
), kept AS (
  SELECT * FROM records WHERE "user" NOT IN ('150000000', '150000007')
)
"""
INGEST_COMMENTS_SQL = COMMENT_RECORDS_SQL + \
    'SELECT line_no, "user", game, comment_time, comment_date, comment FROM records'
DROP_BLOCKLISTED_SQL = COMMENT_RECORDS_SQL + 'SELECT line_no, "user", game, comment FROM kept'
COMMENT_COUNTS_SQL = COMMENT_RECORDS_SQL + "SELECT game, count(*) AS comments FROM kept GROUP BY game"

CLICK_RECORDS_SQL = r"""
WITH parts AS (
  SELECT line_no, value, string_split(value, chr(9)) AS f FROM click_feed
), fields AS (
  SELECT line_no, f[1] AS ip, try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS event_time,
         string_split(f[3], ' ')[2] AS url, TRY_CAST(f[4] AS INTEGER) AS status, f[5] AS referrer
  FROM parts WHERE value IS NOT NULL AND len(f) >= 5
), seg AS (
  SELECT *, string_split(url, '/')[3] AS s FROM fields
  WHERE event_time IS NOT NULL AND starts_with(url, '/class')
), records AS (
  SELECT line_no, ip, event_time,
         TRY_CAST(regexp_extract(s, '^(.*)\.[^.]*$', 1) AS INTEGER) AS course_id, status, referrer
  FROM seg WHERE strpos(s, '.') > 0
), clicks AS (
  SELECT * FROM records WHERE course_id IS NOT NULL AND course_id <> 0
), referred AS (
  SELECT *, regexp_extract(substr(trimmed, strpos(trimmed, '//') + 2), '^([^/]+)/', 1) AS host
  FROM (SELECT *, regexp_replace(referrer, '/+$', '') AS trimmed FROM clicks)
  WHERE strpos(trimmed, '//') > 0 AND host <> ''
)
"""
INGEST_CLICKS_SQL = CLICK_RECORDS_SQL + "SELECT line_no, ip, event_time, course_id, status, referrer FROM clicks"
REFERRED_CLICKS_SQL = CLICK_RECORDS_SQL + "SELECT line_no, event_time, course_id, host FROM referred"
DAILY_CLICKS_SQL = CLICK_RECORDS_SQL + """
SELECT event_time::DATE AS day, course_id, strftime(event_time::DATE, '%Y%m%d') || '_' || course_id AS row_key,
       count(*) AS clicks
FROM clicks GROUP BY 1, 2"""
DAILY_REFERRER_CLICKS_SQL = CLICK_RECORDS_SQL + """
SELECT event_time::DATE AS day, host, course_id,
       strftime(event_time::DATE, '%Y%m%d') || '_' || host || '_' || course_id AS row_key, count(*) AS clicks
FROM referred GROUP BY 1, 2, 3"""
SINGLE_BATCH_CLICKS_SQL = CLICK_RECORDS_SQL + """
SELECT event_time::DATE AS day, course_id, count(*) AS clicks, 0 AS batch_id FROM clicks GROUP BY 1, 2"""
LOOKUP_COUNTERS_SQL = CLICK_RECORDS_SQL + """
, keys AS (
  SELECT d::DATE AS day, c::INTEGER AS course_id
  FROM range(DATE '2019-10-01', DATE '2019-11-01', INTERVAL 1 DAY) t(d), range(1, 1001) u(c)
), counters AS (
  SELECT event_time::DATE AS day, course_id, count(*) AS clicks FROM clicks GROUP BY 1, 2
)
SELECT k.day, k.course_id, coalesce(c.clicks, 0) AS clicks
FROM keys k LEFT JOIN counters c ON k.day = c.day AND k.course_id = c.course_id"""

FILM_RATINGS_SQL = r"""
WITH parts AS (SELECT line_no, value, string_split(value, chr(9)) AS f FROM film_feed)
SELECT line_no,
       CASE WHEN regexp_full_match(f[1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(f[1] AS DOUBLE) END AS star,
       f[2] AS bd, f[3] AS quote, f[4] AS title
FROM parts WHERE value IS NOT NULL AND len(f) >= 4"""


def _comments(spark: SparkSession, base: str) -> DataFrame:
    return accepted(parse_comments(read_table(spark, base, "comment_feed")))


def _clicks(spark: SparkSession, base: str) -> DataFrame:
    return accepted(parse_clicks(read_table(spark, base, "click_feed")))


def feed_quality(spark: SparkSession, base: str) -> DataFrame:
    """Lines, rejected lines and repeated lines per feed and day of delivery."""
    every = None
    for feed, parse, key in (("catalog_feed", parse_catalog, "line_no"), ("activity_feed", parse_activity, "seq"),
                             ("comment_feed", parse_comments, "line_no"), ("click_feed", parse_clicks, "line_no"),
                             ("film_feed", parse_films, "line_no")):
        # Parsers keep what they are given as line number, so the line itself comes with it.
        lines = read_table(spark, base, feed)
        parsed = parse(lines.withColumn(key, F.struct(F.col(key).alias("line_no"), "received_at", "value")))
        rows = parsed.select(F.lit(feed).alias("feed"), f"{key}.*", "reason")
        every = rows if every is None else every.unionByName(rows)
    return logs.feed_quality(every)


def ingest_comments(spark: SparkSession, base: str) -> DataFrame:
    """Comment records with the whole comment text; malformed lines go to a rejects table."""
    parsed = parse_comments(read_table(spark, base, "comment_feed"))
    write_parquet(rejects(parsed, "line_no"), run_dir(spark, "comment_rejects"))
    return accepted(parsed)


def drop_blocklisted(spark: SparkSession, base: str) -> DataFrame:
    """Comment records whose user is not on the blocklist."""
    kept = logs.drop_blocklisted(_comments(spark, base), logs.blocklist_table(spark))
    return kept.select("line_no", "user", "game", "comment")


def comment_counts(spark: SparkSession, base: str) -> DataFrame:
    """All-time comments per game after removing blocklisted users; the batch form of the comment stream."""
    return logs.comment_counts(logs.drop_blocklisted(_comments(spark, base), logs.blocklist_table(spark)))


def ingest_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Course click records parsed from access-log lines."""
    return _clicks(spark, base)


def referred_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Course clicks that came from another site, with the referring host."""
    return logs.referred_clicks(_clicks(spark, base)).select("line_no", "event_time", "course_id", "host")


def daily_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per UTC event day and course, with the counter row key."""
    return logs.daily_clicks(_clicks(spark, base))


def daily_referrer_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Clicks per UTC event day, referring host and course, with the counter row key."""
    return logs.daily_referrer_clicks(logs.referred_clicks(_clicks(spark, base)))


def lookup_counters(spark: SparkSession, base: str, first_day: str = "2019-10-01", last_day: str = "2019-10-31",
                    courses: int = 1000) -> DataFrame:
    """Daily course counters for every day and course id of a key range, 0 where never counted."""
    counters = logs.daily_clicks(_clicks(spark, base))
    keys = logs.day_course_keys(spark, first_day, last_day, courses)
    return logs.lookup_counters(counters, keys, ["day", "course_id"])


def ingest_film_ratings_batch(spark: SparkSession, base: str) -> DataFrame:
    """Film rating lines parsed in batch (the stream job lands the same rows)."""
    return accepted(parse_films(read_table(spark, base, "film_feed")))
