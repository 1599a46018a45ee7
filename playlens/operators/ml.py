"""Model jobs on ``pyspark.ml``: playtime ratings and ALS, review sentiment, reviewer segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator, MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.operators.activity import first_appearance_ids, play_records

TWO_53 = 2 ** 53
#: Recommendations: pairs of player and game that a task scores, the most players and games it holds for that, the
#: games of one stored block, and the players and games scored at once.
TASK_PAIRS, MOST_PLAYERS, TASK_GAMES = 1 << 31, 1 << 14, 1 << 20
BLOCK_GAMES, SCORED_PLAYERS, SCORED_GAMES = 1 << 15, 256, 1 << 12


# ------------------------------------------------------------ seeded order and splits
def seeded_uniform(key: Column, seed: int) -> Column:
    """A value in [0, 1) that depends only on ``key`` and ``seed`` (not on partitioning)."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(TWO_53)).cast("double") / float(TWO_53)


def train_test_split(df: DataFrame, key: str, train: float = 0.7, seed: int = 42) -> DataFrame:
    """Adds ``split`` = ``train`` or ``test`` from a seeded hash of ``key``."""
    return df.withColumn("split", F.when(seeded_uniform(F.col(key), seed) < train, "train").otherwise("test"))


def shuffle_rows(df: DataFrame, key: str, seed: int = 42) -> DataFrame:
    """Rows with a repeatable random order key, sorted by it (ties by ``key``)."""
    return df.withColumn("random", seeded_uniform(F.col(key), seed)).orderBy("random", key)


# ------------------------------------------------------------ ratings and ALS
def playtime_ratings(records: DataFrame, min_plays: int = 3, users: DataFrame | None = None,
                     games: DataFrame | None = None) -> DataFrame:
    """1-10 implicit ratings per play record from the game's longest play.

    ``rating = max(1, round_half_up(duration / game_max * 10, 2))``; a game
    whose longest play is 0 or less rates 1.0. Dense user and game ids follow
    first appearance over all play records, before games with fewer than
    ``min_plays`` plays are dropped, so game ids have gaps. Pass stored
    dictionaries ``users(user, user_id)`` and ``games(game, game_id)`` to keep their ids.
    """
    plays = play_records(records)
    users = first_appearance_ids(plays, "user", "user_id") if users is None else users
    games = first_appearance_ids(plays, "game", "game_id") if games is None else games
    profile = plays.groupBy("game").agg(F.count(F.lit(1)).alias("_plays"), F.max("duration").alias("_max"))
    kept = plays.join(profile.filter(F.col("_plays") >= min_plays), "game")
    scaled = F.floor(F.col("duration") / F.col("_max") * 1000 + 0.5) / 100
    rating = F.when(F.col("_max") <= 0, F.lit(1.0)).otherwise(F.greatest(F.lit(1.0), scaled))
    return (kept.join(users.select("user", "user_id"), "user").join(games.select("game", "game_id"), "game")
            .select("seq", "user_id", "game_id", "game", rating.cast("double").alias("rating")))


def fit_recommender(ratings: DataFrame, seed: int = 42, rank: int = 10, max_iter: int = 20,
                    reg: float = 0.01) -> ALSModel:
    """Explicit-feedback ALS on ``(user_id, game_id, rating)``; unseen users and games are dropped at prediction."""
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol="user_id", itemCol="game_id",
              ratingCol="rating", coldStartStrategy="drop", implicitPrefs=False)
    return als.fit(ratings)


def evaluate_recommender(model: ALSModel, test: DataFrame) -> DataFrame:
    """Held-out RMSE over test rows whose user and game the model has seen."""
    predicted = model.transform(test)
    rows = predicted.count()
    rmse = RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction").evaluate(predicted) \
        if rows else float("nan")
    spark = test.sparkSession
    return spark.createDataFrame([(rows, float(rmse))], "test_rows BIGINT, rmse DOUBLE")


def _blocks(factors: DataFrame, rows: int, size: int, in_task: int, name: str) -> DataFrame:
    """``factors(id, features)`` as blocks of about ``size`` ids, with about ``in_task`` ids in a partition."""
    block = F.pmod(F.xxhash64("id"), F.lit(max(1, -(-rows // size)))).alias(f"{name}_block")
    packed = factors.groupBy(block).agg(F.collect_list(F.struct("id", "features")).alias("of"))
    return packed.repartitionByRange(max(1, -(-rows // in_task)), f"{name}_block").select(
        f"{name}_block", F.col("of.id").alias(f"{name}_ids"), F.flatten("of.features").alias(f"{name}_factors"))


class _BestGames:
    """The k best games so far of each player of a block."""

    def __init__(self, players: np.ndarray, factors: np.ndarray, k: int):
        self.players, self.factors, self.k = players, factors, k
        #: By how much a matrix product may differ from a plain sum, for a game of length 1.
        self.slack = 2 * factors.shape[1] * np.finfo(np.float32).eps * np.linalg.norm(factors, axis=1)
        self.scores = np.full((len(players), k), -np.inf, np.float32)
        self.games = np.full((len(players), k), np.iinfo(np.int32).max, np.int32)

    def add(self, games: np.ndarray, factors: np.ndarray) -> None:
        for a in range(0, len(self.players), SCORED_PLAYERS):
            for b in range(0, len(games), SCORED_GAMES):
                self._add(slice(a, a + SCORED_PLAYERS), games[b:b + SCORED_GAMES], factors[b:b + SCORED_GAMES])

    def _add(self, part: slice, games: np.ndarray, factors: np.ndarray) -> None:
        found = self.factors[part] @ factors.T
        least = self.scores[part, -1]
        if len(games) > self.k and np.isneginf(least).any():
            least = np.maximum(least, np.partition(found, -self.k, axis=1)[:, -self.k])
        least = least - self.slack[part] * np.linalg.norm(factors, axis=1).max()
        # Equal scores count too, as the lower game id wins.
        hits = np.flatnonzero(found >= least[:, None])
        if not len(hits):
            return
        row, col = np.divmod(hits, len(games))
        exact = np.zeros(len(hits), np.float32)
        for ours, theirs in zip(self.factors[part].T, factors.T, strict=True):  # summed in order, whatever the block sizes
            exact += ours[row] * theirs[col]
        touched, place = np.unique(row, return_inverse=True)
        rows = np.concatenate((np.repeat(np.arange(len(touched)), self.k), place))
        scores = np.concatenate((self.scores[part][touched].ravel(), exact))
        ids = np.concatenate((self.games[part][touched].ravel(), games[col]))
        order = np.lexsort((ids, -scores, rows))
        starts = np.searchsorted(rows[order], np.arange(len(touched)))
        best = order[starts[:, None] + np.arange(self.k)]
        self.scores[part.start + touched], self.games[part.start + touched] = scores[best], ids[best]

    def rows(self) -> pa.RecordBatch:
        real = ~np.isneginf(self.scores)
        players = np.repeat(self.players, real.sum(axis=1))
        return pa.RecordBatch.from_arrays([pa.array(players, pa.int32()), pa.array(self.games[real], pa.int32()),
                                           pa.array(self.scores[real].astype(np.float64))], ["user_id", "game_id", "prediction"])


def _score_blocks(k: int):
    """Turns pairs of a player and a game block into the best games of each player, among a task's games."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, best = None, None
        for batch in batches:
            for at in range(batch.num_rows):
                new, players, player_factors, games, game_factors = (batch.column(c)[at] for c in range(5))
                if new.as_py() != block:
                    if best:
                        yield best.rows()
                    ids = players.values.to_numpy()
                    block, best = new.as_py(), _BestGames(ids, player_factors.values.to_numpy().reshape(len(ids), -1), k)
                ids = games.values.to_numpy()
                best.add(ids, game_factors.values.to_numpy().reshape(len(ids), -1))
        if best:
            yield best.rows()

    return run


def score_games(model: ALSModel, k: int, users: DataFrame | None = None) -> DataFrame:
    """``(user_id, game_id, prediction)``: per user the k best of the games that one task scores.

    Every player is scored against every game. A task scores a bounded number
    of such pairs, so more players and games make more tasks, not longer ones.
    """
    players, games = model.userFactors, model.itemFactors
    if users is not None:
        players = players.join(users.select(F.col("user_id").alias("id")), "id", "left_semi")
    n_players, n_games = players.count(), games.count()
    size = min(MOST_PLAYERS, max(SCORED_PLAYERS, TASK_PAIRS // max(1, min(n_games, TASK_GAMES))))
    left = _blocks(players, n_players, size, size, "player")
    right = _blocks(games, n_games, BLOCK_GAMES, TASK_GAMES, "game").drop("game_block")
    # Neither side is broadcast: each task reads one part of the players and one of the games.
    return left.hint("shuffle_replicate_nl").crossJoin(right).mapInArrow(
        _score_blocks(k), "user_id int, game_id int, prediction double")


def recommend_games(model: ALSModel, k: int = 20, users: DataFrame | None = None) -> DataFrame:
    """Top-k games per user (every user, or those in ``users(user_id)``), ranked
    1..k by prediction, ties by lower game id.

    Already played games are not excluded.
    """
    order = Window.partitionBy("user_id").orderBy(F.desc("prediction"), "game_id")
    return score_games(model, k, users).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "user_id", "rank", "game_id", "prediction")


# ------------------------------------------------------------ sentiment
def tokens(text: Column) -> Column:
    """Split on single spaces, drop empty tokens, keep case and punctuation."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), " ", -1), lambda t: t != "")


def labelled_corpus(corpus: DataFrame) -> DataFrame:
    """``neg.txt`` lines labelled 0 and ``pos.txt`` lines labelled 1; repeats and empty lines kept."""
    labelled = corpus.filter(F.col("source").isin("neg.txt", "pos.txt")).select(
        "line_no", tokens(F.col("value")).alias("words"),
        F.when(F.col("source") == "pos.txt", 1).otherwise(0).alias("label"),
    )
    return labelled


def term_frequencies(corpus: DataFrame) -> DataFrame:
    """Occurrences of each distinct token per line."""
    return corpus.select("line_no", F.explode(tokens(F.col("value"))).alias("term")).groupBy("line_no", "term").agg(
        F.count(F.lit(1)).alias("tf"))


def tfidf(labelled: DataFrame) -> DataFrame:
    """``tf * ln((n + 1) / (df + 1))`` per document and term, over exact (unhashed) terms.

    The document count ``n`` is one scalar; document frequencies are one row
    per term.
    """
    n = labelled.count()
    tf = labelled.select("line_no", F.explode("words").alias("term")).groupBy("line_no", "term").agg(
        F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return tf.join(df, "term").select(
        "line_no", "term", (F.col("tf") * F.log((F.lit(n) + 1) / (F.col("df") + 1))).alias("weight"))


def sentiment_pipeline(num_features: int = 1 << 18) -> Pipeline:
    """Hashed term counts, IDF weights and multinomial naive Bayes (smoothing 1) as one pipeline."""
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial"),
    ])


def evaluate_sentiment(model: PipelineModel, test: DataFrame) -> DataFrame:
    """Hold-out accuracy beside the share of the larger class in the test rows."""
    predicted = model.transform(test.withColumn("label", F.col("label").cast("double")))
    counts = test.groupBy("label").count().collect()
    rows = sum(r["count"] for r in counts)
    majority = max((r["count"] for r in counts), default=0) / rows if rows else None
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy", labelCol="label").evaluate(predicted) \
        if rows else None
    return test.sparkSession.createDataFrame([(rows, accuracy, majority)],
                                             "test_rows BIGINT, accuracy DOUBLE, majority_share DOUBLE")


def score_sentiment(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Predicted class per line and the probability of that class."""
    scored = model.transform(texts)
    return scored.select(
        "line_no", F.col("prediction").cast("int").alias("prediction"),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )


# ------------------------------------------------------------ segments
def with_vector(features: DataFrame) -> DataFrame:
    """The feature array as an ML vector column."""
    return features.withColumn("vector", array_to_vector("features"))


def fit_segments(features: DataFrame, k: int = 5, seed: int = 1, max_iter: int = 300) -> KMeansModel:
    """K-means run until the assignment is stable (tolerance 0), so each centre is the mean of its members.

    Raises if it isn't stable after ``max_iter`` rounds.
    """
    model = KMeans(k=k, seed=seed, featuresCol="vector", predictionCol="cluster", maxIter=max_iter, tol=0.0) \
        .fit(with_vector(features))
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"segments did not become stable in {max_iter} rounds")
    return model


def assign_segments(model: KMeansModel, features: DataFrame) -> DataFrame:
    """The nearest centre of each feature row."""
    return model.transform(with_vector(features)).select("seq", "features", "vector", "cluster")


def nearest_centres(features: DataFrame, centres: list[list[float]]) -> DataFrame:
    """``features`` with ``cluster``, the number of the nearest centre, and ``distance``, squared and Euclidean."""
    def distance(centre: list[float]) -> Column:
        steps = F.zip_with("features", F.array(*map(F.lit, centre)), lambda x, c: (x - c) * (x - c))
        return F.aggregate(steps, F.lit(0.0), lambda total, step: total + step)

    best = F.least(*[F.struct(distance(centre).alias("distance"), F.lit(k).alias("cluster")) for k, centre in enumerate(centres)])
    return features.withColumn("best", best).select(*features.columns, "best.cluster", "best.distance")


def segment_profiles(assigned: DataFrame, names: list[str]) -> DataFrame:
    """Per cluster: size and the mean of its members' features."""
    cols = [F.avg(F.col("features")[i]).alias(n) for i, n in enumerate(names)]
    return assigned.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("size"), *cols)


def silhouette(assigned: DataFrame) -> float:
    """Mean silhouette of an assignment with squared Euclidean distance."""
    return ClusteringEvaluator(featuresCol="vector", predictionCol="cluster",
                               distanceMeasure="squaredEuclidean").evaluate(assigned)
