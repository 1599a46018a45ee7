"""Activity-feed jobs: typed records, sales, playtime statistics, bands, ids and feed export.

Each job that has an exactly stated result carries a DuckDB statement of it
(``*_SQL``), over views named after the input tables, used to test the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.operators import activity as act
from playlens.session import run_dir
from playlens.sinks.files import write_parquet, write_text
from playlens.sources.feeds import accepted, parse_activity, rejects
from playlens.sources.tables import read_table

# Accepted activity records in DuckDB: tab fields, four or more, duration only
# when field 4 is a plain decimal number.
ACTIVITY_RECORDS_SQL = r"""
WITH parts AS (
  SELECT seq, received_at, value, string_split(value, chr(9)) AS f FROM activity_feed
), records AS (
  SELECT seq, received_at, f[1] AS "user", f[2] AS game, f[3] AS behavior,
         CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(f[4] AS DOUBLE) END AS duration
  FROM parts WHERE value IS NOT NULL AND len(f) >= 4
), plays AS (
  SELECT * FROM records WHERE behavior = 'play' AND duration IS NOT NULL
)
"""

INGEST_ACTIVITY_SQL = ACTIVITY_RECORDS_SQL + 'SELECT seq, received_at, "user", game, behavior, duration FROM records'
FILTER_BEHAVIOR_SQL = ACTIVITY_RECORDS_SQL + \
    "SELECT seq, \"user\", game, duration FROM records WHERE behavior = 'play'"
GAME_SALES_SQL = ACTIVITY_RECORDS_SQL + \
    "SELECT game, count(*) AS sales FROM records WHERE behavior = 'purchase' GROUP BY game"
PLAYTIME_STATS_SQL = ACTIVITY_RECORDS_SQL + """
SELECT game, sum(duration) AS total_hours, count(*) AS plays, sum(duration) / count(*) AS mean_hours
FROM plays GROUP BY game"""
GAME_PLAY_PROFILE_SQL = ACTIVITY_RECORDS_SQL + \
    "SELECT game, count(*) AS plays, max(duration) AS max_hours FROM plays GROUP BY game"
PLAYTIME_DISTRIBUTION_SQL = ACTIVITY_RECORDS_SQL + """
SELECT game,
       CASE WHEN duration < 1 THEN '<1' WHEN duration < 10 THEN '1-10' WHEN duration < 100 THEN '10-100'
            WHEN duration < 1000 THEN '100-1000' ELSE '1000+' END AS band,
       count(*) AS plays
FROM plays GROUP BY 1, 2"""
ASSIGN_DENSE_IDS_SQL = ACTIVITY_RECORDS_SQL + """
SELECT game, min(seq) AS first_seq, CAST(row_number() OVER (ORDER BY min(seq)) AS INTEGER) AS game_id
FROM records GROUP BY game"""

EXPORT_FEED_SQL = ACTIVITY_RECORDS_SQL + """
SELECT seq, concat_ws(chr(9), "user", game, behavior, coalesce(CAST(duration AS VARCHAR), '')) AS line FROM records"""
MOST_PLAYED_GAME_PLAYTIMES_SQL = ACTIVITY_RECORDS_SQL + """
SELECT seq, "user", duration FROM records
WHERE behavior = 'play' AND game = (SELECT game FROM records GROUP BY game ORDER BY count(*) DESC, game LIMIT 1)"""
SINGLE_BATCH_PLAYTIME_SQL = ACTIVITY_RECORDS_SQL + """
SELECT game, sum(duration) AS total_hours, count(*) AS plays, sum(duration) / count(*) AS mean_hours, 0 AS batch_id
FROM plays GROUP BY game"""


def _records(spark: SparkSession, base: str) -> DataFrame:
    return accepted(parse_activity(read_table(spark, base, "activity_feed")))


def ingest_activity(spark: SparkSession, base: str) -> DataFrame:
    """Typed activity records; malformed lines go to a rejects table (seq, reason)."""
    parsed = parse_activity(read_table(spark, base, "activity_feed"))
    write_parquet(rejects(parsed, "seq"), run_dir(spark, "activity_rejects"))
    return accepted(parsed)


def filter_behavior(spark: SparkSession, base: str, behavior: str = "play") -> DataFrame:
    """Activity records of one behaviour (default ``play``), matched exactly: ``Play`` and ``play `` do not match."""
    return act.filter_behavior(_records(spark, base), behavior).select("seq", "user", "game", "duration")


def game_sales(spark: SparkSession, base: str) -> DataFrame:
    """All-time purchase records per game; the batch form of the streaming sales job."""
    return act.game_sales(_records(spark, base))


def playtime_stats(spark: SparkSession, base: str) -> DataFrame:
    """Total, number and mean of play durations per game over the whole feed."""
    return act.playtime_stats(_records(spark, base))


def game_play_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per game, the number of play records and the longest play."""
    return act.game_play_profile(_records(spark, base))


def playtime_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Play records per game and playtime band (<1, 1-10, 10-100, 100-1000, 1000+ hours) for the distribution chart."""
    return act.playtime_distribution(_records(spark, base))


def approx_playtime_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th-percentile play duration per game, from mergeable quantile sketches."""
    return act.approx_playtime_quantiles(_records(spark, base))


def assign_dense_ids(spark: SparkSession, base: str) -> DataFrame:
    """Dense integer game ids 1..n in order of each game's first activity record."""
    return act.first_appearance_ids(_records(spark, base), "game", "game_id").select("game", "first_seq", "game_id")


def export_feed(spark: SparkSession, base: str) -> DataFrame:
    """Feed lines rebuilt from typed records, also written as text files."""
    lines = act.feed_lines(_records(spark, base))
    write_text(lines.select("line"), run_dir(spark, "activity_export"))
    return lines
