"""Jobs on how each game does: sales under discounts, retention, themes of its reviews, and an overview of all sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import catalog as cat
from playlens.operators import games
from playlens.plans import catalog, logs
from playlens.plans.activity import ACTIVITY_RECORDS_SQL
from playlens.sources.feeds import accepted, parse_activity
from playlens.sources.tables import read_table

DISCOUNT_SALES_SQL = ACTIVITY_RECORDS_SQL + """
, cells AS (SELECT line_no, received_at, value, string_split(value, chr(9)) AS f FROM catalog_feed),
offers AS (
  SELECT f[7] AS game, received_at, arg_max(f[3] IS DISTINCT FROM f[4], line_no) AS discounted FROM cells
  WHERE value <> '' AND len(f) >= 7 AND f[2] NOT IN ('', 'bundle') AND f[6] <> '' AND f[7] <> '' GROUP BY ALL
), held AS (
  SELECT *, greatest(0, epoch(least(coalesce(lead(received_at) OVER (PARTITION BY game ORDER BY received_at), l), l)) - epoch(received_at)) / 86400 AS days
  FROM offers, (SELECT max(received_at) AS l FROM activity_feed)
), sold AS (
  SELECT r.game, o.discounted FROM (SELECT * FROM records WHERE behavior = 'purchase') r
  ASOF LEFT JOIN offers o ON r.game = o.game AND r.received_at >= o.received_at
)
SELECT game, coalesce(d, 0) AS discount_sales, coalesce(f, 0) AS full_price_sales, coalesce(e, 0) AS earlier_sales,
       discount_days::DOUBLE AS discount_days, full_price_days::DOUBLE AS full_price_days
FROM (SELECT game, sum(CASE WHEN discounted THEN days ELSE 0 END) AS discount_days,
             sum(CASE WHEN discounted THEN 0 ELSE days END) AS full_price_days FROM held GROUP BY game)
LEFT JOIN (SELECT game, count(*) FILTER (discounted) AS d, count(*) FILTER (NOT discounted) AS f,
                  count(*) FILTER (discounted IS NULL) AS e FROM sold GROUP BY game) USING (game)"""
GAME_RETENTION_SQL = ACTIVITY_RECORDS_SQL + """
, played AS (SELECT DISTINCT game, "user", year(received_at) * 12 + month(received_at) AS m FROM plays),
players AS (SELECT game, "user", min(m) AS s FROM played GROUP BY ALL),
spans AS (SELECT game, "user", s, unnest(range(0, (SELECT max(m) FROM played) - s + 1)) AS months FROM players)
SELECT s.game, months::INTEGER AS months, count(*) AS started, count(p.m) AS returned, count(p.m) / count(*) AS share
FROM spans s LEFT JOIN played p ON p.game = s.game AND p."user" = s."user" AND p.m = s.s + s.months GROUP BY ALL"""
REVIEW_THEMES_SQL = """
WITH told AS (SELECT seq, game.id AS game_id, review, voted_up FROM api_reviews
              WHERE game.id IS NOT NULL AND review IS NOT NULL AND voted_up IS NOT NULL),
sizes AS (SELECT game_id, (count(*) FILTER (voted_up))::HUGEINT AS l, (count(*) FILTER (NOT voted_up))::HUGEINT AS d FROM told GROUP BY game_id),
words AS (SELECT DISTINCT seq, game_id, voted_up, unnest(string_split(review, ' ')) AS word FROM told),
held AS (SELECT game_id, word, count(*) FILTER (voted_up) AS up, count(*) FILTER (NOT voted_up) AS down FROM words WHERE word <> '' GROUP BY ALL),
led AS (SELECT *, up * d - down * l AS ahead FROM held JOIN sizes USING (game_id) WHERE l > 0 AND d > 0)
SELECT game_id, CASE WHEN ahead > 0 THEN 'positive' ELSE 'negative' END AS opinion,
       (row_number() OVER (PARTITION BY game_id, ahead > 0 ORDER BY abs(ahead) DESC, word))::INTEGER AS rank, word,
       CASE WHEN ahead > 0 THEN up ELSE down END AS reviews, abs(up / l - down / d) AS lead
FROM led WHERE ahead <> 0 QUALIFY rank <= 10"""


def discount_sales(spark: SparkSession, base: str) -> DataFrame:
    """Per game: purchases while it was discounted and at full price, with the days it spent at each."""
    lines = read_table(spark, base, "catalog_feed")
    # The parser keeps what it is given as line number, so the time of receipt comes with it.
    named = accepted(cat.ingest_catalog(lines.withColumn("line_no", F.struct("line_no", "received_at"))))
    listings = cat.clean_catalog(named).select("name", "price", "original_price", "line_no.*")
    feed = read_table(spark, base, "activity_feed")
    purchases = accepted(parse_activity(feed)).filter(F.col("behavior") == "purchase")
    return games.discount_sales(listings, purchases, F.lit(feed.agg(F.max("received_at")).first()[0]).cast("timestamp"))


def game_retention(spark: SparkSession, base: str) -> DataFrame:
    """Per game and number of months after the start, the share of players who play again."""
    return games.game_retention(accepted(parse_activity(read_table(spark, base, "activity_feed"))))


def game_overview(spark: SparkSession, base: str) -> DataFrame:
    """Sales, players, hours, comments, reviews and tags of every game, from all sources."""
    return games.game_overview(
        catalog.dedup_games(spark, base).select(F.col("name").alias("game")),
        catalog.explode_tags(spark, base).withColumnRenamed("name", "game"),
        accepted(parse_activity(read_table(spark, base, "activity_feed"))),
        logs.comment_counts(spark, base),
        read_table(spark, base, "api_reviews").select(F.col("game.name").alias("game"), "voted_up"))


def review_themes(spark: SparkSession, base: str) -> DataFrame:
    """Per game, the words that set its positive and its negative reviews apart."""
    return games.review_themes(read_table(spark, base, "api_reviews").select(F.col("game.id").alias("game_id"), "review", "voted_up"))
