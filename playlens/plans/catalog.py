"""Catalog-feed jobs: validation, tags, review buckets and the monthly leaderboard."""

from __future__ import annotations

import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import catalog as cat
from playlens.operators import leaderboard as lb
from playlens.plans import activity
from playlens.session import run_dir
from playlens.sinks.files import read_csv, write_csv, write_json, write_parquet, write_text
from playlens.sinks.sql import read_jdbc, upsert_jdbc
from playlens.sinks.versions import replace_table, table_dir
from playlens.sources.feeds import accepted, rejects
from playlens.sources.tables import read_table


CATALOG_LINES_SQL = """
WITH parts AS (SELECT line_no, value, string_split(value, chr(9)) AS f FROM catalog_feed),
lines AS (
  SELECT line_no, f[1] AS img_src, f[2] AS game_detail, f[3] AS original_price, f[4] AS price,
         f[5] AS review_summary, f[6] AS date, f[7] AS name
  FROM parts WHERE value IS NOT NULL AND value <> '' AND len(f) >= 7
), clean AS (
  SELECT * FROM lines WHERE game_detail NOT IN ('', 'bundle') AND date <> '' AND name <> ''
)
"""
INGEST_CATALOG_SQL = CATALOG_LINES_SQL + "SELECT * FROM lines"
CLEAN_CATALOG_SQL = CATALOG_LINES_SQL + "SELECT line_no, name, date, game_detail FROM clean"
DEDUP_GAMES_SQL = CATALOG_LINES_SQL + """
SELECT name, min(line_no) AS line_no, arg_min(game_detail, line_no) AS game_detail, arg_min(price, line_no) AS price,
       arg_min(date, line_no) AS date
FROM clean GROUP BY name"""

EXPORT_CATALOG_FEED_SQL = CATALOG_LINES_SQL + """
SELECT line_no, concat_ws(chr(9), coalesce(img_src, ''), coalesce(game_detail, ''), coalesce(original_price, ''),
       coalesce(price, ''), coalesce(review_summary, ''), coalesce(date, ''), coalesce(name, '')) AS line
FROM lines"""


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "catalog_feed")


def _details(spark: SparkSession, base: str) -> DataFrame:
    return cat.expand_game_detail(cat.used_games(_lines(spark, base)))


def _rollups(spark: SparkSession, base: str) -> DataFrame:
    return cat.review_rollups(_details(spark, base))


def ingest_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Split catalog lines into seven fields; malformed lines go to a rejects table."""
    parsed = cat.ingest_catalog(_lines(spark, base))
    write_parquet(rejects(parsed, "line_no"), run_dir(spark, "catalog_rejects"))
    return accepted(parsed)


def export_catalog_feed(spark: SparkSession, base: str) -> DataFrame:
    """Accepted catalog rows written back as tab-separated feed lines (text files)."""
    lines = cat.catalog_feed_lines(accepted(cat.ingest_catalog(_lines(spark, base))))
    path = run_dir(spark, "catalog_export")
    write_text(lines.select("line"), path)
    return lines


def clean_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Catalog rows of released single games: no empty detail, no bundle, a release date and a name."""
    rows = cat.clean_catalog(accepted(cat.ingest_catalog(_lines(spark, base))))
    return rows.select("line_no", "name", "date", "game_detail")


def dedup_games(spark: SparkSession, base: str) -> DataFrame:
    """The first valid catalog line per exact game name; later re-crawls never replace it."""
    return cat.used_games(_lines(spark, base)).select("name", "line_no", "game_detail", "price", "date")


def expand_game_detail(spark: SparkSession, base: str) -> DataFrame:
    """Each used game's detail parsed into tags, the overview map and the review chart."""
    return _details(spark, base).select(
        "name", "support_tags", "user_tags", "user_reviews", "rollup_type", "start_date", "end_date", "rollups"
    )


def explode_tags(spark: SparkSession, base: str) -> DataFrame:
    """One row per user tag of each used game, with spaces removed."""
    return cat.explode_tags(_details(spark, base))


def tag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each user tag over the de-duplicated released games."""
    return cat.tag_counts(cat.explode_tags(_details(spark, base)))


def tag_popularity(spark: SparkSession, base: str) -> DataFrame:
    """Per user tag: games that carry it, purchases of these games and hours played in them."""
    return cat.tag_popularity(explode_tags(spark, base), activity.game_sales(spark, base), activity.playtime_stats(spark, base))


def tag_cloud(spark: SparkSession, base: str, round_no: int = 7, step: int = 50) -> DataFrame:
    """The leading ``round_no * step`` tags by count, ranked, for the dashboard tag cloud."""
    return cat.tag_cloud(tag_counts(spark, base), round_no, step)


def review_rollups(spark: SparkSession, base: str) -> DataFrame:
    """Monthly review buckets ``(name, time, up, down)`` of the used games' monthly charts."""
    return _rollups(spark, base)


def distinct_games(spark: SparkSession, base: str) -> DataFrame:
    """Game names that have at least one monthly review bucket."""
    return cat.distinct_games(_rollups(spark, base))


def query_catalog_documents(spark: SparkSession, base: str) -> DataFrame:
    """Ad-hoc SQL over the expanded catalog documents, through a temporary view.

    The view gets a name of its own per call, so concurrent calls in one session
    do not collide; it is dropped once the query is analysed.
    """
    docs = cat.used_games(_lines(spark, base))
    view = f"catalog_documents_{uuid.uuid4().hex}"
    cat.expand_game_detail(docs).createOrReplaceTempView(view)
    result = spark.sql(
        f"""
        SELECT name, date, original_price, price,
               NOT (price <=> original_price) AS discounted,
               CAST(CASE WHEN user_tags IS NULL THEN 0 ELSE size(user_tags) END AS INT) AS tag_count
        FROM {view}
        """
    )
    spark.catalog.dropTempView(view)
    return result


def restrict_to_months(spark: SparkSession, base: str) -> DataFrame:
    """Buckets that fall exactly on a UTC month start of the 2017-01..2019-10 calendar."""
    return lb.restrict_to_months(_rollups(spark, base))


def _monthly(spark: SparkSession, base: str) -> DataFrame:
    return lb.monthly_buckets(lb.restrict_to_months(_rollups(spark, base)))


def cumulative_upvotes(spark: SparkSession, base: str) -> DataFrame:
    """Per game and month, up-votes summed over the unbroken run of months ending there."""
    return lb.cumulative_upvotes(_monthly(spark, base))


def cumulative_upvotes_carry(spark: SparkSession, base: str) -> DataFrame:
    """Per game, a running up-vote total over every calendar month from its first bucket."""
    return lb.cumulative_upvotes_carry(_monthly(spark, base))


def monthly_top_games(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top ``k`` games per month by that month's own up-votes."""
    return lb.monthly_top_games(_rollups(spark, base), k)


def monthly_leaderboard_frame(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top ``k`` games per month by cumulative up-votes, ties by name (not written)."""
    return lb.monthly_leaderboard(_rollups(spark, base), k)


def monthly_leaderboard(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top ten games per month by cumulative up-votes, stored as a table partitioned by month."""
    path = run_dir(spark, "monthly_leaderboard")
    rows = monthly_leaderboard_frame(spark, base, k)
    write_parquet(rows, path, partition_by=["month"])
    return spark.read.schema(rows.schema).parquet(path).select("month", "rank", "name", "cumulative_up")


def ranking_export(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Chart rows in time order, also written as one headerless CSV file that replaces the last export.

    ``target`` is the table of exports, by default a lasting one in the shared folder.
    """
    rows = lb.ranking_export(monthly_leaderboard_frame(spark, base))
    path = replace_table(rows, target or table_dir(spark, "ranking_export"), lambda df, path: write_csv(df, path, single_file=True))
    return read_csv(spark, path, "name STRING, type STRING, value BIGINT, date STRING, rank INT", header=False)


def ranking_frames(spark: SparkSession, base: str) -> DataFrame:
    """Bar-race frames, also written as one JSON document per month."""
    frames = lb.ranking_frames(monthly_leaderboard_frame(spark, base), spark)
    path = run_dir(spark, "ranking_frames")
    write_json(frames, path)
    return spark.read.schema(frames.schema).json(path)


def game_review_series(spark: SparkSession, base: str) -> DataFrame:
    """Each game's monthly up-vote series in time order."""
    return lb.game_review_series(_monthly(spark, base))


def leaderboard_sql_roundtrip(spark: SparkSession, base: str, url: str | None = None,
                              properties: dict | None = None) -> DataFrame:
    """Write the leaderboard to SQL table ``top10`` and read it back with a query.

    Without ``url`` an embedded database in the run folder is used, which only
    this process can open. A stored row of the same month and rank is replaced.
    """
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("pass the JDBC url of the SQL database that holds table top10")
        folder = run_dir(spark, "sql")
        if folder.startswith("file:"):
            folder = urlparse(folder).path
        url = f"jdbc:derby:{folder}/db;create=true"
        properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = monthly_leaderboard_frame(spark, base).select(
        "name",
        (F.unix_date("month").cast("bigint") * 86400).alias("time"),
        F.col("cumulative_up").alias("recommendations_up"),
        "rank",
    )
    upsert_jdbc(rows, url, "top10", ["time", "rank"], properties)
    query = '(SELECT "name", "time", "recommendations_up", "rank" FROM top10) t'
    out = read_jdbc(spark, url, query, properties)
    return out.select(
        "name", F.col("time").cast("bigint").alias("time"),
        F.col("recommendations_up").cast("bigint").alias("recommendations_up"), F.col("rank").cast("int").alias("rank"),
    ).checkpoint(eager=True)
