"""Review jobs: cleaning, the reviewer-game graphs, engagement metrics and segments."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import graph as g
from playlens.operators import reviews as rv
from playlens.functions.text import SCRAPED_NAME_PUNCTUATION
from playlens.operators.ids import kth_smallest
from playlens.session import run_dir
from playlens.sinks.files import append_documents, write_json, write_parquet
from playlens.sinks.gexf import gexf_rows, write_gexf
from playlens.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

REVIEW_ROWS_SQL = r"""
WITH r AS (
  SELECT seq, game.id AS game_id, author.user_id AS user_id, author.playtime_forever AS playtime,
         author.num_games_owned AS owned, author.num_reviews AS nrev, voted_up, votes_up, votes_funny, comment_count
  FROM api_reviews
)
"""
GAME_ENGAGEMENT_SQL = REVIEW_ROWS_SQL + """
SELECT game_id, count(*) AS reviews,
       CASE WHEN count(voted_up) > 0 THEN count(*) FILTER (WHERE voted_up) / count(voted_up) END AS positive_share,
       count(DISTINCT user_id) / (SELECT count(DISTINCT user_id) FROM r) AS reviewer_share,
       avg(playtime) AS mean_playtime
FROM r GROUP BY game_id"""
REVIEWER_ACTIVITY_SQL = REVIEW_ROWS_SQL + """
, pairs AS (
  SELECT user_id, game_id, count(*) AS n, arg_max_null(playtime, seq) AS p FROM r WHERE user_id IS NOT NULL
  GROUP BY user_id, game_id
)
SELECT user_id, count(game_id) AS games, CAST(sum(n) AS BIGINT) AS reviews,
       CAST(coalesce(sum(p), 0) AS BIGINT) AS total_playtime
FROM pairs GROUP BY user_id"""
GAME_COMPETITION_SQL = REVIEW_ROWS_SQL + """
, rg AS (SELECT DISTINCT user_id, game_id FROM r WHERE user_id IS NOT NULL AND game_id IS NOT NULL),
n AS (SELECT game_id, count(*) AS n FROM rg GROUP BY game_id),
s AS (
  SELECT a.game_id AS game_a, b.game_id AS game_b, count(*) AS shared
  FROM rg a JOIN rg b ON a.user_id = b.user_id AND a.game_id < b.game_id GROUP BY 1, 2
)
SELECT game_a, game_b, shared, shared / (na.n + nb.n - shared) AS jaccard
FROM s JOIN n na ON na.game_id = game_a JOIN n nb ON nb.game_id = game_b"""
REVIEWER_FEATURES_SQL = """
SELECT seq, [author.num_games_owned::DOUBLE, author.num_reviews::DOUBLE, author.playtime_forever::DOUBLE,
             voted_up::INT::DOUBLE, votes_up::DOUBLE, votes_funny::DOUBLE, comment_count::DOUBLE] AS features
FROM api_reviews
WHERE author IS NOT NULL AND author.num_games_owned IS NOT NULL AND author.num_reviews IS NOT NULL
  AND author.playtime_forever IS NOT NULL AND voted_up IS NOT NULL AND votes_up IS NOT NULL
  AND votes_funny IS NOT NULL AND comment_count IS NOT NULL"""
CLEAN_API_REVIEWS_SQL = r"""
SELECT seq, author.user_id AS user_id,
       regexp_replace(game.name, '[^一-龥a-zA-Z0-9 ]', '', 'g') AS game,
       author.playtime_forever AS playtime,
       regexp_replace(coalesce(review, ''), '[^一-龥a-zA-Z0-9 ]', '', 'g') AS text
FROM api_reviews
WHERE author.user_id IS NOT NULL AND regexp_replace(game.name, '[^一-龥a-zA-Z0-9 ]', '', 'g') <> ''"""


REVIEW_GRAPH_SQL = r"""
WITH clean AS (
  SELECT seq, author.user_id AS user_id, regexp_replace(game.name, '[^一-龥a-zA-Z0-9 ]', '', 'g') AS game,
         author.playtime_forever AS playtime,
         regexp_replace(coalesce(review, ''), '[^一-龥a-zA-Z0-9 ]', '', 'g') AS text
  FROM api_reviews
  WHERE author.user_id IS NOT NULL AND regexp_replace(game.name, '[^一-龥a-zA-Z0-9 ]', '', 'g') <> ''
), v AS (
  SELECT row_number() OVER (ORDER BY first_seq, k) AS id, kind, name, weight FROM (
    SELECT 0 AS k, 'user' AS kind, user_id AS name, min(seq) AS first_seq, count(*) AS weight FROM clean GROUP BY 2, 3
    UNION ALL
    SELECT 1, 'game', game, min(seq), count(*) FROM clean GROUP BY 2, 3)
), pairs AS (
  SELECT user_id, game, arg_max(text, seq) AS text, arg_max_null(playtime, seq) AS playtime FROM clean GROUP BY 1, 2
), e AS (
  SELECT u.id AS src, g.id AS dst, p.user_id, p.game, p.text, p.playtime, u.weight AS sw, g.weight AS dw
  FROM pairs p JOIN v u ON u.kind = 'user' AND u.name = p.user_id JOIN v g ON g.kind = 'game' AND g.name = p.game
), text_kept AS (SELECT * FROM e WHERE text <> '' AND sw > 10 AND dw > 10),
text_deg AS (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM text_kept UNION ALL SELECT dst FROM text_kept)
             GROUP BY id HAVING count(*) > 6),
play_kept AS (SELECT * FROM e WHERE sw > 10 AND dw > 10),
play_deg AS (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM play_kept UNION ALL SELECT dst FROM play_kept)
             GROUP BY id HAVING count(*) > 6),
play_edges AS (SELECT * FROM play_kept WHERE src IN (SELECT id FROM play_deg) AND dst IN (SELECT id FROM play_deg))
"""
REVIEW_VERTICES_SQL = REVIEW_GRAPH_SQL + "SELECT id, kind, name, weight FROM v"
REVIEW_EDGES_SQL = REVIEW_GRAPH_SQL + "SELECT src, dst, text, playtime FROM e"
REVIEW_GRAPH_EDGES_SQL = REVIEW_GRAPH_SQL + """
SELECT src, dst, user_id, game, text FROM text_kept
WHERE src IN (SELECT id FROM text_deg) AND dst IN (SELECT id FROM text_deg)"""
REVIEW_GRAPH_VERTICES_SQL = REVIEW_GRAPH_SQL + \
    "SELECT v.id, v.kind, v.name, v.weight, d.degree FROM v JOIN text_deg d USING (id)"
PLAYTIME_GRAPH_SQL = REVIEW_GRAPH_SQL + "SELECT src, dst, user_id, game, playtime FROM play_edges"
STORE_GRAPH_VERTICES_SQL = REVIEW_GRAPH_SQL + \
    "SELECT v.id AS verticeId, v.name FROM v JOIN play_deg d USING (id)"
PLAYTIME_COMPONENTS_SQL = REVIEW_GRAPH_SQL.replace("WITH clean AS", "WITH RECURSIVE clean AS") + """
, und AS (SELECT src AS a, dst AS b FROM play_edges UNION SELECT dst, src FROM play_edges),
reach(id, c) AS (SELECT id, id FROM play_deg UNION SELECT u.b, r.c FROM reach r JOIN und u ON u.a = r.id)
SELECT id, min(c) AS component FROM reach GROUP BY id"""
COPY_COLLECTION_SQL = "SELECT * FROM api_reviews WHERE seq IN (SELECT seq FROM api_reviews ORDER BY seq LIMIT 300000)"

# Scraped-card cleaning; the punctuation class lists the characters deleted from game names.
_PUNCT_CLASS = "".join("\\" + c if c in "\\[]^-" else ("''" if c == "'" else c) for c in " " + SCRAPED_NAME_PUNCTUATION)
SCRAPED_CARDS_SQL = f"""
WITH c AS (
  SELECT seq, regexp_replace("user".name, '[^一-龥a-zA-Z0-9]', '', 'g') AS "user",
         regexp_replace(game.name, '[{_PUNCT_CLASS}]', '', 'g') AS game,
         regexp_replace(replace(content, '<br>', ''), '[^一-龥a-zA-Z0-9 ]', '', 'g') AS text,
         regexp_replace(hours, '[一-龥, ]', '', 'g') AS h
  FROM scraped_reviews
), cards AS (
  SELECT seq, "user", game, text,
         CASE WHEN regexp_full_match(h, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(h AS DOUBLE) END AS hours
  FROM c WHERE "user" <> ''
)
"""
CLEAN_SCRAPED_REVIEWS_SQL = SCRAPED_CARDS_SQL + "SELECT * FROM cards"
POPULAR_GAME_GRAPH_SQL = SCRAPED_CARDS_SQL + """
, w AS (SELECT game, count(*) AS game_weight FROM cards GROUP BY game),
p AS (SELECT "user", game, arg_max(text, seq) AS text FROM cards GROUP BY 1, 2)
SELECT p."user", p.game, p.text, w.game_weight FROM p JOIN w USING (game) WHERE p.text <> '' AND w.game_weight > 15"""


def _reviews(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "api_reviews")


def _graph(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    clean = rv.clean_api_reviews(_reviews(spark, base))
    vertices = rv.review_vertices(clean)
    return vertices, rv.review_edges(clean, vertices)


def clean_api_reviews(spark: SparkSession, base: str) -> DataFrame:
    """API reviews projected to (user, game, playtime, text) with display-safe names and texts."""
    return rv.clean_api_reviews(_reviews(spark, base))


def clean_scraped_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Scraped review cards with usable user names, punctuation-free game names and numeric hours."""
    return rv.clean_scraped_reviews(read_table(spark, base, "scraped_reviews"))


def review_vertices(spark: SparkSession, base: str) -> DataFrame:
    """One vertex per reviewer and per game in one id space, weighted by review rows."""
    return _graph(spark, base)[0]


def review_edges(spark: SparkSession, base: str) -> DataFrame:
    """One reviewer-to-game edge per pair with the latest review's text and playtime."""
    return _graph(spark, base)[1].select("src", "dst", "text", "playtime")


def _review_graph(spark, base, weight_above=10, degree_above=6):
    vertices, edges = _graph(spark, base)
    return rv.prune_review_graph(vertices, edges, weight_above, degree_above, require_text=True)


def _playtime_graph(spark, base, weight_above=10, degree_above=6):
    vertices, edges = _graph(spark, base)
    return rv.prune_review_graph(vertices, edges, weight_above, degree_above, require_text=False)


def review_graph(spark: SparkSession, base: str) -> DataFrame:
    """The pruned reputation graph; vertices and edges are stored as document tables."""
    kept_v, kept_e = _review_graph(spark, base)
    out = run_dir(spark, "review_graph")
    edges = kept_e.select("src", "dst", "user_id", "game", "text")
    write_json(kept_v.select("id", "kind", "name", "weight", "degree"), f"{out}/vertices")
    write_json(edges, f"{out}/edges")
    return spark.read.schema("src BIGINT, dst BIGINT, user_id STRING, game STRING, text STRING").json(f"{out}/edges")


def review_graph_vertices(spark: SparkSession, base: str) -> DataFrame:
    """The vertices kept by the pruned reputation graph, with their degrees."""
    return _review_graph(spark, base)[0].select("id", "kind", "name", "weight", "degree")


def playtime_graph(spark: SparkSession, base: str) -> DataFrame:
    """Reviewer-game edges weighted by playtime, pruned to heavy, well-connected vertices."""
    return _playtime_graph(spark, base)[1].select("src", "dst", "user_id", "game", "playtime")


def playtime_components(spark: SparkSession, base: str) -> DataFrame:
    """Components of the playtime graph; the number of rounds is logged and stored beside them."""
    kept_v, kept_e = _playtime_graph(spark, base)
    comp, rounds = g.connected_components(kept_e.select("src", "dst"), kept_v.select("id"))
    out = run_dir(spark, "playtime_components")
    spark.createDataFrame([(rounds,)], "rounds INT").write.json(f"{out}/report")
    log.info("playtime components: %d rounds", rounds)
    return comp


def playtime_communities(spark: SparkSession, base: str) -> DataFrame:
    """Every player and game of the playtime graph by name, with its community and that community's size."""
    kept_v, kept_e = _playtime_graph(spark, base)
    comp, _ = g.connected_components(kept_e.select("src", "dst"), kept_v.select("id"))
    return rv.communities(kept_v, comp)


def store_graph_vertices(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Append the playtime-graph vertices as ``(verticeId, name)`` documents to ``target``
    (a new collection by default), skipping ids already stored, so a rerun adds nothing."""
    kept_v, _ = _playtime_graph(spark, base)
    docs = kept_v.select(F.col("id").alias("verticeId"), "name")
    target = target or run_dir(spark, "vertex_documents")
    schema = "verticeId BIGINT, name STRING"
    append_documents(docs, target, "verticeId", schema)
    return spark.read.schema(schema).json(target)


def graph_gexf_export(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """GEXF files for the pruned review graph (with positions, text labels) and the
    playtime graph (playtime labels), as ``review.gexf`` and ``playtime.gexf`` part
    folders under ``target`` (a new folder by default). Returns the written lines."""
    out = target or run_dir(spark, "gexf")
    vertices, edges = _graph(spark, base)
    rv_v, rv_e = rv.prune_review_graph(vertices, edges, 10, 6, require_text=True)
    pt_v, pt_e = rv.prune_review_graph(vertices, edges, 10, 6, require_text=False)
    review_rows = gexf_rows(rv_v, rv_e, "text", positions=True).withColumn("graph", F.lit("review"))
    playtime_rows = gexf_rows(pt_v, pt_e, "playtime").withColumn("graph", F.lit("playtime"))
    write_gexf(review_rows.drop("graph"), f"{out}/review.gexf")
    write_gexf(playtime_rows.drop("graph"), f"{out}/playtime.gexf")
    written = [spark.read.text(f"{out}/{g}.gexf").select(F.lit(g).alias("graph"), F.col("value").alias("text"))
               for g in ("review", "playtime")]
    return written[0].unionByName(written[1])


def popular_game_graph(spark: SparkSession, base: str, weight_above: int = 15) -> DataFrame:
    """Scraped-review edges with text for games with more than ``weight_above`` cards.

    The set of those games is written beside them.
    """
    cards = rv.clean_scraped_reviews(read_table(spark, base, "scraped_reviews"))
    edges, popular = rv.popular_game_graph(cards, weight_above)
    write_parquet(popular, run_dir(spark, "popular_games"))
    return edges


def game_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Per game: reviews, positive share, share of all reviewers, mean playtime."""
    return rv.game_engagement(_reviews(spark, base))


def game_competition(spark: SparkSession, base: str) -> DataFrame:
    """Shared reviewers and Jaccard overlap for every pair of games with a common reviewer."""
    return rv.game_competition(_reviews(spark, base))


def reviewer_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per player: distinct games reviewed, review rows and total playtime."""
    return rv.reviewer_activity(_reviews(spark, base))


def approx_game_reach(spark: SparkSession, base: str) -> DataFrame:
    """Review rows and approximate distinct reviewers per game."""
    return rv.approx_game_reach(_reviews(spark, base))


def reviewer_features(spark: SparkSession, base: str) -> DataFrame:
    """Seven unscaled numeric features per review for segmentation."""
    return rv.reviewer_features(_reviews(spark, base))


def copy_collection(spark: SparkSession, base: str, limit: int = 300_000, target: str | None = None) -> DataFrame:
    """Copy the ``limit`` earliest crawled reviews, unchanged, into a new JSON collection.

    The cut-off ``seq`` is found exactly by narrowing histograms of the
    ``seq`` column; the copy is then a filter on ``seq`` that the Parquet scan
    applies. A target equal to the source is refused before anything is written.
    """
    source = table_path(base, "api_reviews")
    target = target or run_dir(spark, "review_copy")
    if target.rstrip("/") == source.rstrip("/"):
        raise ValueError("copy target equals its source")
    reviews = _reviews(spark, base)
    cut = kth_smallest(reviews, "seq", limit)
    copied = reviews if cut is None else reviews.filter(F.col("seq") <= cut)
    write_json(copied, target)
    return spark.read.schema(reviews.schema).json(target)
