"""Model jobs: playtime ratings and recommendations, review sentiment, reviewer segments."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayesModel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import IDFModel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import ml
from playlens.operators.activity import play_records
from playlens.operators.ids import extend_ids
from playlens.operators.reviews import FEATURE_COLUMNS, reviewer_features
from playlens.session import run_dir
from playlens.sinks.files import read_csv, write_csv, write_json, write_parquet
from playlens.sinks.versions import read_newest, replace_table, table_dir
from playlens.sources.feeds import accepted, parse_activity
from playlens.sources.pages import extract_api_reviews
from playlens.sources.tables import read_table

SEED = 42
TRAINED_BEFORE = dt.datetime(2019, 7, 1, tzinfo=dt.timezone.utc)
log = logging.getLogger(__name__)

PLAYTIME_RATINGS_SQL = r"""
WITH parts AS (SELECT seq, value, string_split(value, chr(9)) AS f FROM activity_feed),
plays AS (
  SELECT seq, f[1] AS "user", f[2] AS game, CAST(f[4] AS DOUBLE) AS duration FROM parts
  WHERE value IS NOT NULL AND len(f) >= 4 AND f[3] = 'play'
    AND regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
users AS (SELECT "user", row_number() OVER (ORDER BY min(seq)) AS user_id FROM plays GROUP BY "user"),
games AS (SELECT game, row_number() OVER (ORDER BY min(seq)) AS game_id, count(*) AS n, max(duration) AS mx
          FROM plays GROUP BY game)
SELECT p.seq, CAST(u.user_id AS INTEGER) AS user_id, CAST(g.game_id AS INTEGER) AS game_id, p.game,
       CASE WHEN g.mx <= 0 THEN 1.0 ELSE greatest(1.0, floor(p.duration / g.mx * 1000 + 0.5) / 100) END AS rating
FROM plays p JOIN users u USING ("user") JOIN games g USING (game) WHERE g.n >= 3"""

LABELLED_CORPUS_SQL = """
SELECT CASE WHEN source = 'pos.txt' THEN 1 ELSE 0 END AS label, count(*) AS lines
FROM review_corpus WHERE source IN ('neg.txt', 'pos.txt') GROUP BY 1"""
TERM_FREQUENCIES_SQL = """
SELECT line_no, term, count(*) AS tf
FROM (SELECT line_no, unnest(string_split(value, ' ')) AS term FROM review_corpus)
WHERE term <> '' GROUP BY 1, 2"""
TFIDF_SQL = """
WITH docs AS (SELECT line_no, value FROM review_corpus WHERE source IN ('neg.txt', 'pos.txt')),
tf AS (
  SELECT line_no, term, count(*) AS tf
  FROM (SELECT line_no, unnest(string_split(value, ' ')) AS term FROM docs) WHERE term <> '' GROUP BY 1, 2
),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT line_no, term, tf * ln(((SELECT count(*) FROM docs) + 1) / (df + 1)) AS weight FROM tf JOIN df USING (term)"""


def _ratings(spark: SparkSession, base: str) -> DataFrame:
    return ml.playtime_ratings(accepted(parse_activity(read_table(spark, base, "activity_feed"))))


def playtime_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Ratings per play record, also written as CSV with a header row."""
    path = run_dir(spark, "ratings")
    write_csv(_ratings(spark, base), path, header=True)
    return read_csv(spark, path, "seq BIGINT, user_id INT, game_id INT, game STRING, rating DOUBLE")


def train_test_split(spark: SparkSession, base: str, train: float = 0.7, seed: int = SEED) -> DataFrame:
    """A 70/30 train/test assignment of the rating rows that depends only on seq and the seed."""
    return ml.train_test_split(_ratings(spark, base), "seq", train, seed).select("seq", "split")


def shuffle_rows(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Rating rows in a repeatable random order from a seeded hash of seq."""
    return ml.shuffle_rows(_ratings(spark, base).select("seq"), "seq", seed).select("seq", "random")


def recommender_evaluation(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Fit ALS on the train split, save it and the split, report held-out RMSE."""
    out = run_dir(spark, "recommender")
    split = ml.train_test_split(_ratings(spark, base), "seq", 0.7, seed)
    write_parquet(split, f"{out}/ratings_split", partition_by=["split"])
    stored = spark.read.parquet(f"{out}/ratings_split")
    train = stored.filter(F.col("split") == "train")
    test = stored.filter(F.col("split") == "test")
    model = ml.fit_recommender(train, seed)
    model.write().save(f"{out}/als")
    return ml.evaluate_recommender(model, test)


def game_recommendations(spark: SparkSession, base: str, k: int = 20, seed: int = SEED) -> DataFrame:
    """Fit ALS on all ratings, save it, load it back and recommend k games per player."""
    out = run_dir(spark, "recommender_all")
    ratings = _ratings(spark, base)
    write_parquet(ratings, f"{out}/ratings")
    ml.fit_recommender(spark.read.parquet(f"{out}/ratings"), seed).write().save(f"{out}/als")
    return ml.recommend_games(ALSModel.load(f"{out}/als"), k)


def player_recommendations(spark: SparkSession, base: str, players: Iterable[int] = (1,), k: int = 20,
                           seed: int = SEED) -> DataFrame:
    """The top k games, by name, of chosen players, from a model fitted on all ratings, saved and loaded again.

    Only the chosen players are scored. Players without ratings give no rows.
    """
    out = run_dir(spark, "recommender_all")
    write_parquet(_ratings(spark, base), f"{out}/ratings")
    ratings = spark.read.parquet(f"{out}/ratings")
    ml.fit_recommender(ratings, seed).write().save(f"{out}/als")
    chosen = spark.createDataFrame([(player,) for player in set(players)], "user_id INT")
    best = ml.recommend_games(ALSModel.load(f"{out}/als"), k, chosen)
    names = ratings.groupBy("game_id").agg(F.min("game").alias("game"))
    return best.join(names, "game_id").select("user_id", "rank", "game_id", "game", "prediction")


def train_recommender(records: DataFrame, target: str, seed: int = SEED) -> None:
    """Fit the recommender on activity ``records`` and store it under ``target`` with its dictionaries of names.

    Names that an earlier training knew keep their ids; new ones are added.
    Readers see the new model once it is complete.
    """
    spark, plays = records.sparkSession, play_records(records)
    ids = {}
    for key in ("user", "game"):
        schema = f"{key} STRING, {key}_id INT"
        firsts = plays.groupBy(key).agg(F.min("seq").alias("first_seq"))
        found = extend_ids(read_newest(spark, f"{target}/{key}s", schema), firsts, key, "first_seq", f"{key}_id")
        ids[key] = spark.read.schema(schema).parquet(replace_table(found, f"{target}/{key}s"))
    ratings = f"{run_dir(spark, 'ratings')}/ratings"
    write_parquet(ml.playtime_ratings(records, users=ids["user"], games=ids["game"]), ratings)
    model = ml.fit_recommender(spark.read.parquet(ratings), seed)
    saved = f"{run_dir(spark, 'recommender')}/als"
    model.write().save(saved)
    replace_table(spark.createDataFrame([(saved,)], "path STRING"), f"{target}/model")


def serve_recommendations(players: DataFrame, target: str, k: int = 20) -> DataFrame:
    """``(user, rank, game, prediction)`` for ``players(user)`` from the model stored under ``target``; nothing is fitted.

    Players and games that the model doesn't know give no rows.
    """
    spark = players.sparkSession
    users = read_newest(spark, f"{target}/users", "user STRING, user_id INT")
    games = read_newest(spark, f"{target}/games", "game STRING, game_id INT")
    model = ALSModel.load(read_newest(spark, f"{target}/model", "path STRING").first()["path"])
    chosen = users.join(players.select("user").distinct(), "user")
    best = ml.recommend_games(model, k, chosen.select("user_id"))
    return best.join(chosen, "user_id").join(games, "game_id").select("user", "rank", "game", "prediction")


def saved_model_recommendations(spark: SparkSession, base: str, trained_before: dt.datetime = TRAINED_BEFORE,
                                k: int = 20, seed: int = SEED) -> DataFrame:
    """Top games for the players active since the recommender was trained, in two runs: one trains and saves it, one serves.

    The second run sees only the saved model and its dictionaries of names, so
    players and games that came later change no prediction.
    """
    target = run_dir(spark, "saved_recommender")
    feed = read_table(spark, base, "activity_feed")
    train_recommender(accepted(parse_activity(feed.filter(F.col("received_at") < trained_before))), target, seed)
    later = accepted(parse_activity(feed.filter(F.col("received_at") >= trained_before)))
    return serve_recommendations(play_records(later), target, k)


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    return ml.labelled_corpus(read_table(spark, base, "review_corpus"))


def labelled_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Class counts; the labelled corpus (line_no, words, label) is written as a table."""
    path = run_dir(spark, "labelled_corpus")
    write_parquet(_labelled(spark, base), path)
    return spark.read.parquet(path).groupBy("label").agg(F.count(F.lit(1)).alias("lines")).select(
        F.col("label").cast("int").alias("label"), "lines")


def term_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each space-separated token per review line, case kept."""
    return ml.term_frequencies(read_table(spark, base, "review_corpus"))


def tfidf(spark: SparkSession, base: str) -> DataFrame:
    """TF-IDF weight of every exact term in every labelled review line."""
    return ml.tfidf(_labelled(spark, base))


def sentiment_evaluation(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Train TF-IDF + naive Bayes on 70% of the labelled lines, save it, report test accuracy."""
    out = run_dir(spark, "sentiment")
    labelled = _labelled(spark, base).filter(F.size("words") > 0)
    split = ml.train_test_split(labelled, "line_no", 0.7, seed)
    write_parquet(split, f"{out}/corpus_split", partition_by=["split"])
    stored = spark.read.parquet(f"{out}/corpus_split").withColumn("label", F.col("label").cast("double"))
    model = ml.sentiment_pipeline().fit(stored.filter(F.col("split") == "train"))
    model.write().save(f"{out}/model")
    return ml.evaluate_sentiment(model, stored.filter(F.col("split") == "test"))


def _fit_sentiment_all(spark: SparkSession, base: str, out: str) -> str:
    labelled = _labelled(spark, base).filter(F.size("words") > 0).withColumn("label", F.col("label").cast("double"))
    ml.sentiment_pipeline().fit(labelled).write().save(f"{out}/model")
    return f"{out}/model"


def sentiment_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Score unlabelled game reviews with the saved sentiment models."""
    path = _fit_sentiment_all(spark, base, run_dir(spark, "sentiment_all"))
    model = PipelineModel.load(path)
    texts = read_table(spark, base, "review_corpus").filter(F.col("source") == "game_content.txt").select(
        "line_no", ml.tokens(F.col("value")).alias("words"))
    return ml.score_sentiment(model, texts)


def model_persistence(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Save the recommender and the IDF and naive Bayes models, reload them and
    compare their outputs on the same rows: one row per model."""
    out = run_dir(spark, "models")
    write_parquet(_ratings(spark, base), f"{out}/ratings")
    ratings = spark.read.parquet(f"{out}/ratings")
    als = ml.fit_recommender(ratings, seed)
    als.write().save(f"{out}/als")
    before = als.transform(ratings).select("seq", F.col("prediction").alias("p0"))
    after = ALSModel.load(f"{out}/als").transform(ratings).select("seq", F.col("prediction").alias("p1"))
    als_diff = before.join(after, "seq").agg(F.count(F.lit(1)).alias("rows"),
                                             F.max(F.abs(F.col("p0") - F.col("p1"))).alias("diff"))
    write_parquet(_labelled(spark, base).filter(F.size("words") > 0), f"{out}/corpus")
    labelled = spark.read.parquet(f"{out}/corpus").withColumn("label", F.col("label").cast("double"))
    pipe = ml.sentiment_pipeline().fit(labelled)
    idf, nb = pipe.stages[1], pipe.stages[2]
    idf.write().save(f"{out}/idf")
    nb.write().save(f"{out}/naive_bayes")
    reloaded = PipelineModel(stages=[pipe.stages[0], IDFModel.load(f"{out}/idf"), NaiveBayesModel.load(f"{out}/naive_bayes")])
    p0 = pipe.transform(labelled).select("line_no", F.col("prediction").alias("p0"))
    p1 = reloaded.transform(labelled).select("line_no", F.col("prediction").alias("p1"))
    nb_diff = p0.join(p1, "line_no").agg(F.count(F.lit(1)).alias("rows"),
                                         F.max(F.abs(F.col("p0") - F.col("p1"))).alias("diff"))
    a, b = als_diff.collect()[0], nb_diff.collect()[0]
    return spark.createDataFrame(
        [("als", f"{out}/als", a["rows"], float(a["diff"] or 0.0)),
         ("idf+naive_bayes", f"{out}/idf,{out}/naive_bayes", b["rows"], float(b["diff"] or 0.0))],
        "model STRING, path STRING, rows_compared BIGINT, max_abs_diff DOUBLE")


def _segments(spark: SparkSession, base: str, k: int = 5, seed: int = 1):
    features = reviewer_features(read_table(spark, base, "api_reviews")).cache()
    model = ml.fit_segments(features, k, seed)
    return features, model


def player_segments(spark: SparkSession, base: str, k: int = 5, seed: int = 1, target: str | None = None) -> DataFrame:
    """Five reviewer segments: size and centre per cluster. The model is saved and the stored
    collection of cluster centres replaced (``target``, by default a lasting one in the shared folder)."""
    features, model = _segments(spark, base, k, seed)
    model.write().save(f"{run_dir(spark, 'segments')}/kmeans")
    profiles = ml.segment_profiles(ml.assign_segments(model, features), FEATURE_COLUMNS)
    path = replace_table(profiles, target or table_dir(spark, "segment_centres"), write_json)
    features.unpersist()
    return spark.read.schema(
        "cluster INT, size BIGINT, " + ", ".join(f"{c} DOUBLE" for c in FEATURE_COLUMNS)).json(path)


def segment_new_reviews(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """Newly fetched reviews with the nearest of the saved segments; they have no part in its fitting.

    ``model`` is the folder of a saved segment model; without it one is fitted
    on the stored reviews and saved first. The silhouette over the new
    reviews is logged and stored beside the result.
    """
    out = run_dir(spark, "new_review_segments")
    if model is None:
        model = f"{out}/kmeans"
        features, fitted = _segments(spark, base)
        fitted.write().save(model)
        features.unpersist()
    centres = [centre.tolist() for centre in KMeansModel.load(model).clusterCenters()]
    complete = extract_api_reviews(read_table(spark, base, "api_responses")).dropna(subset=FEATURE_COLUMNS)
    values = F.array(*[F.col(c).cast("int").cast("double") if c == "voted_up" else F.col(c).cast("double") for c in FEATURE_COLUMNS])
    reviews = complete.select("url", "recommendation_id", "user_id", values.alias("features"))
    write_parquet(ml.nearest_centres(reviews, centres), f"{out}/reviews")
    found = spark.read.parquet(f"{out}/reviews")
    several = found.select("cluster").distinct().count() > 1
    score = ml.silhouette(ml.with_vector(found)) if several else None
    spark.createDataFrame([(score,)], "silhouette DOUBLE").write.json(f"{out}/report")
    log.warning("new reviews by saved segments: silhouette %s", score)
    return found


def segment_evaluation(spark: SparkSession, base: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Assign every review to its nearest centre (written as (seq, cluster)) and report the silhouette."""
    features, model = _segments(spark, base, k, seed)
    out = run_dir(spark, "segment_assignment")
    assigned = ml.assign_segments(model, features)
    write_parquet(assigned.select("seq", F.col("cluster").cast("int").alias("cluster")), out)
    rows = assigned.count()
    score = ml.silhouette(assigned) if rows else None
    features.unpersist()
    return spark.createDataFrame([(k, rows, score)], "k INT, rows BIGINT, silhouette DOUBLE")


def review_sentiment_by_game(spark: SparkSession, base: str) -> DataFrame:
    """Per game: store reviews, the share the sentiment model scores positive, the
    voted-up share, and how often the model agrees with the reviewer's own vote.

    The model is trained on the labelled corpus, saved, loaded back and applied
    to every store review text (tokens as in the corpus).
    """
    path = _fit_sentiment_all(spark, base, run_dir(spark, "review_sentiment"))
    model = PipelineModel.load(path)
    texts = read_table(spark, base, "api_reviews").select(
        "seq", F.col("game.id").alias("game_id"), "voted_up", ml.tokens(F.col("review")).alias("words"),
        F.lit(0).alias("line_no"))
    scored = model.transform(texts)
    positive = F.col("prediction") == 1.0
    return scored.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(positive.cast("double")).alias("predicted_positive_share"),
        F.avg(F.col("voted_up").cast("double")).alias("voted_up_share"),
        F.avg(F.when(F.col("voted_up").isNotNull(), (positive == F.col("voted_up")).cast("double")))
        .alias("agreement"),
    )
