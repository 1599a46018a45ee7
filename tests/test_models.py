"""Laws of the model jobs: repeatable splits, ranked recommendations, segment centres."""

import math

import numpy as np
from pyspark.sql import functions as F

from playlens.operators import ml
from playlens.plans import models


def test_ratings_example(spark):
    rows = [(1, None, "u1", "A", "play", 200.0), (2, None, "u2", "A", "play", 50.0),
            (3, None, "u3", "A", "play", 1.0), (4, None, "u1", "B", "play", 5.0), (5, None, "u1", "B", "play", 6.0)]
    df = spark.createDataFrame(rows, "seq BIGINT, received_at TIMESTAMP, user STRING, game STRING, behavior STRING, "
                                     "duration DOUBLE")
    got = {r.seq: (r.rating, r.game_id) for r in ml.playtime_ratings(df).collect()}
    assert got == {1: (10.0, 1), 2: (2.5, 1), 3: (1.0, 1)}


def test_split_is_repeatable_and_near_share(spark):
    df = spark.range(20000).withColumnRenamed("id", "seq")
    a = ml.train_test_split(df, "seq", 0.7, 7)
    b = ml.train_test_split(df.repartition(13), "seq", 0.7, 7)
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.filter(F.col("split") == "train").count() / 20000
    assert abs(share - 0.7) < 0.01


def test_shuffle_order_is_repeatable(spark):
    df = spark.range(500).withColumnRenamed("id", "seq")
    a = [r.seq for r in ml.shuffle_rows(df, "seq", 3).collect()]
    b = [r.seq for r in ml.shuffle_rows(df.repartition(7), "seq", 3).collect()]
    assert a == b and sorted(a) == list(range(500)) and a != list(range(500))


def test_recommendation_laws(spark, sf0001):
    recs = models.game_recommendations(spark, sf0001).collect()
    ratings = models._ratings(spark, sf0001)
    users = {r.user_id for r in ratings.select("user_id").distinct().collect()}
    games = ratings.select("game_id").distinct().count()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    assert set(by_user) == users
    for rows in by_user.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, min(20, games) + 1))
        preds = [r.prediction for r in rows]
        assert all(preds[i] >= preds[i + 1] for i in range(len(preds) - 1))


def test_recommender_rmse_is_finite(spark, sf0001):
    row = models.recommender_evaluation(spark, sf0001).collect()[0]
    assert row.test_rows > 0 and math.isfinite(row.rmse) and row.rmse >= 0


def test_segment_laws(spark, sf001):
    profiles = models.player_segments(spark, sf001).collect()
    features, model = models._segments(spark, sf001)
    x = np.array([r.features for r in features.collect()])
    assert sum(p.size for p in profiles) == len(x)
    centres = np.array([[getattr(p, c) for c in ml_cols()] for p in sorted(profiles, key=lambda p: p.cluster)])
    nearest = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1).argmin(1)
    for p in profiles:
        members = x[nearest == p.cluster]
        assert len(members) == p.size
        assert np.allclose(members.mean(0), centres[p.cluster], rtol=1e-6)


def ml_cols():
    from playlens.operators.reviews import FEATURE_COLUMNS

    return FEATURE_COLUMNS


def test_silhouette_matches_recomputation(spark, sf0001):
    row = models.segment_evaluation(spark, sf0001).collect()[0]
    features, model = models._segments(spark, sf0001)
    assigned = ml.assign_segments(model, features).collect()
    x = np.array([r.features for r in assigned])
    c = np.array([r.cluster for r in assigned])
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(x)):
        own = c == c[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, c == k].mean() for k in set(c) if k != c[i])
        s.append((b - a) / max(a, b))
    assert -1 <= row.silhouette <= 1
    assert abs(row.silhouette - np.mean(s)) < 1e-6


def test_sentiment_tokens_keep_case(spark):
    df = spark.createDataFrame([(1, "Good  good!")], "line_no BIGINT, value STRING")
    got = sorted((r.term, r.tf) for r in ml.term_frequencies(df).collect())
    assert got == [("Good", 1), ("good!", 1)]


def test_review_sentiment_by_game(spark, sf001):
    rows = models.review_sentiment_by_game(spark, sf001).collect()
    from playlens.plans import reviews

    assert {r.game_id: r.reviews for r in rows} == {r.game_id: r.reviews for r in reviews.game_engagement(spark, sf001).collect()}
    for r in rows:
        assert 0 <= r.predicted_positive_share <= 1
        assert r.agreement is None or 0 <= r.agreement <= 1


def test_models_find_planted_structure(spark):
    import random

    from pyspark.sql import functions as F

    from playlens.operators.ml import (assign_segments, evaluate_recommender, evaluate_sentiment, fit_recommender,
                                       fit_segments, sentiment_pipeline, train_test_split)

    rng = random.Random(3)
    # made-up ratings from two planted taste groups: group A likes even games, group B odd games
    rows = []
    for u in range(1, 121):
        for gme in range(1, 41):
            if rng.random() < 0.5:
                likes = (gme % 2 == 0) == (u % 2 == 0)
                rows.append((u * 1000 + gme, u, gme, 9.0 if likes else 2.0))
    ratings = spark.createDataFrame(rows, "seq BIGINT, user_id INT, game_id INT, rating DOUBLE")
    split = train_test_split(ratings, "seq", 0.7, 11)
    train, test = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")
    rmse = evaluate_recommender(fit_recommender(train, 11), test).first().rmse
    mean = train.agg(F.avg("rating")).first()[0]
    baseline = math.sqrt(test.agg(F.avg((F.col("rating") - mean) ** 2)).first()[0])
    assert rmse < 0.5 * baseline

    # made-up review lines: positive lines use one vocabulary, negative lines another
    good, bad, shared = ["great", "fun", "好玩"], ["boring", "crash", "垃圾"], ["game", "the", "map"]
    docs = []
    for i in range(400):
        label = i % 2
        words = [rng.choice(good if label else bad) for _ in range(3)] + [rng.choice(shared) for _ in range(4)]
        docs.append((i, words, float(label)))
    corpus = spark.createDataFrame(docs, "line_no BIGINT, words ARRAY<STRING>, label DOUBLE")
    parts = train_test_split(corpus, "line_no", 0.7, 5)
    model = sentiment_pipeline().fit(parts.filter(F.col("split") == "train"))
    result = evaluate_sentiment(model, parts.filter(F.col("split") == "test")).first()
    assert result.accuracy > result.majority_share + 0.3

    # made-up feature rows around three far-apart centres
    centres = [(0.0,) * 7, (1000.0,) * 7, (0.0, 5000.0, 0.0, 0.0, 0.0, 0.0, 0.0)]
    feats = [(i, [c + rng.uniform(-1, 1) for c in centres[i % 3]]) for i in range(300)]
    features = spark.createDataFrame(feats, "seq BIGINT, features ARRAY<DOUBLE>")
    assigned = assign_segments(fit_segments(features, k=3, seed=1), features).collect()
    groups = {}
    for r in assigned:
        groups.setdefault(r.seq % 3, set()).add(r.cluster)
    assert all(len(v) == 1 for v in groups.values()) and len({next(iter(v)) for v in groups.values()}) == 3


def test_recommendations_for_a_user_subset(spark):
    from playlens.operators.ml import fit_recommender, recommend_games

    rows = [(u * 100 + g, u, g, float((u + g) % 5 + 1)) for u in range(1, 30) for g in range(1, 12)]
    ratings = spark.createDataFrame(rows, "seq BIGINT, user_id INT, game_id INT, rating DOUBLE")
    model = fit_recommender(ratings, 3, max_iter=5)
    users = spark.createDataFrame([(2,), (7,)], "user_id INT")
    recs = recommend_games(model, 4, users).collect()
    assert sorted({r.user_id for r in recs}) == [2, 7] and len(recs) == 8


def test_every_game_is_scored_in_tasks_of_bounded_size(spark, monkeypatch):
    rows = [(u, g, float((u * g) % 7 + 1)) for u in range(1, 41) for g in range(1, 31) if (u + g) % 3]
    model = ml.fit_recommender(spark.createDataFrame(rows, "user_id INT, game_id INT, rating DOUBLE"), 3, max_iter=3)
    players, games = ({r.id: np.array(r.features) for r in side.collect()} for side in (model.userFactors, model.itemFactors))
    for name, value in {"MOST_PLAYERS": 5, "BLOCK_GAMES": 4, "TASK_GAMES": 10}.items():
        monkeypatch.setattr(ml, name, value)
    assert ml.score_games(model, 6).rdd.getNumPartitions() > 12
    for k in (6, 50):
        found = {(r.user_id, r.rank): r for r in ml.recommend_games(model, k).collect()}
        assert len(found) == len(players) * min(k, len(games))
        for user, factors in players.items():
            best = sorted((float(factors @ of) for of in games.values()), reverse=True)[:k]
            own = [found[user, rank + 1] for rank in range(len(best))]
            assert np.allclose([r.prediction for r in own], best, atol=1e-4)
            assert np.allclose([factors @ games[r.game_id] for r in own], best, atol=1e-4)
            assert len({r.game_id for r in own}) == len(own)


def test_equal_predictions_go_to_the_lower_game_id():
    best = ml._BestGames(np.array([1, 2], np.int32), np.ones((2, 1), np.float32), 3)
    for games in ([9, 8, 7, 6, 5], [4, 3], [2, 10]):
        best.add(np.array(games, np.int32), np.ones((len(games), 1), np.float32))
    assert best.games.tolist() == [[2, 3, 4]] * 2


def test_sentiment_scoring_agrees_with_labels(spark, data_root):
    from pyspark.ml import PipelineModel
    from pyspark.sql import functions as F

    base = f"{data_root}/sf0.1"
    import uuid

    from playlens.session import shared_dir

    path = models._fit_sentiment_all(spark, base, f"{shared_dir(spark)}/sentiment-law-{uuid.uuid4().hex}")
    labelled = models._labelled(spark, base)
    scored = ml.score_sentiment(PipelineModel.load(path), labelled)
    joined = scored.join(labelled.select("line_no", "label"), "line_no")
    agree = joined.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert agree > 0.5
    probs = [r.probability for r in scored.select("probability").collect()]
    assert all(0.5 <= p <= 1.0 for p in probs)
    unlabelled = models.sentiment_scoring(spark, base)
    corpus = spark.read.parquet(f"{base}/review_corpus.parquet")
    assert unlabelled.count() == corpus.filter(F.col("source") == "game_content.txt").count()


def test_saved_recommender_serves_after_the_feed_has_grown(spark, sf0001, scratch_dir):
    from playlens.sources.feeds import accepted, parse_activity
    from playlens.sources.tables import read_table

    records = accepted(parse_activity(read_table(spark, sf0001, "activity_feed"))).cache()
    half = records.approxQuantile("seq", [0.5], 0)[0]
    early, target = records.filter(F.col("seq") <= half), f"{scratch_dir}/model"
    models.train_recommender(early, target)

    def ids(key):
        return dict(models.read_newest(spark, f"{target}/{key}s", f"{key} STRING, {key}_id INT").collect())

    before = {key: ids(key) for key in ("user", "game")}
    served = sorted(models.serve_recommendations(records, target, 5).collect())
    rated = ml.playtime_ratings(early).join(early.select("seq", "user"), "seq")
    names = {r.user for r in rated.select("user").distinct().collect()}
    games = {r.game for r in rated.select("game").distinct().collect()}
    assert {r.user for r in served} == names
    assert {r.game for r in served} <= games
    assert len(served) == len(names) * min(5, len(games))
    # Trained again on more records, every known name keeps its id and new ones follow.
    models.train_recommender(records, target)
    for key, known in before.items():
        after = ids(key)
        assert {name: after[name] for name in known} == known
        assert sorted(after.values()) == list(range(1, len(after) + 1)) and len(after) > len(known)


def test_new_reviews_get_the_nearest_saved_segment(spark, sf001):
    rows = models.segment_new_reviews(spark, sf001).collect()
    centres = np.array([list(r)[2:] for r in sorted(models.player_segments(spark, sf001).collect())])
    assert len(rows) > 100
    for r in rows:
        away = ((centres - np.array(r.features)) ** 2).sum(axis=1)
        assert np.isclose(r.distance, away.min(), rtol=1e-6) and np.isclose(away[r.cluster], away.min(), rtol=1e-6)
