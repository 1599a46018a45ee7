"""Jobs that join several stored results, on small inputs worked out by hand and against their parts."""

import random
from collections import defaultdict

from playlens.operators import catalog as cat
from playlens.operators import graph as g
from playlens.operators import reviews as rv
from playlens.plans import logs, models, reviews, streams
from playlens.sinks.versions import merge_by_key


def test_reach_on_a_small_graph(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 4), (4, 4), (1, 2)], "src BIGINT, dst BIGINT")
    found = {r.id: r.reach for r in g.two_hop_reach(edges, g.vertices_of(edges)).collect()}
    assert found == {1: 2, 2: 3, 3: 1, 4: 0}


def test_reach_around_a_hub_stays_near_the_exact_count(spark):
    dice = random.Random(5)
    pairs = ({(k, 0) for k in range(1, 3000)} | {(0, k) for k in range(1, 3000, 2)}
             | {(dice.randrange(1, 3000), dice.randrange(1, 3000)) for _ in range(3000)})
    after = defaultdict(set)
    for a, b in pairs:
        after[a].add(b)
    edges = spark.createDataFrame(sorted(pairs), "src BIGINT, dst BIGINT")
    for row in g.two_hop_reach(edges, g.vertices_of(edges)).collect():
        direct = after[row.id] - {row.id}
        exact = len(direct.union(*[after[k] for k in direct]) - {row.id})
        assert abs(row.reach - exact) <= 0.08 * exact


def test_tag_popularity(spark):
    tags = spark.createDataFrame([("A", "RPG"), ("A", "Indie"), ("A", "RPG"), ("B", "RPG"), ("C", "Chess")], "name STRING, tag STRING")
    sales = spark.createDataFrame([("A", 2), ("B", 1), ("X", 9)], "game STRING, sales BIGINT")
    hours = spark.createDataFrame([("B", 1.5)], "game STRING, total_hours DOUBLE")
    found = {tuple(r) for r in cat.tag_popularity(tags, sales, hours).collect()}
    assert found == {("RPG", 2, 3, 1.5), ("Indie", 1, 2, 0.0), ("Chess", 1, 0, 0.0)}


def test_communities(spark):
    vertices = spark.createDataFrame([(0, "user", "u"), (1, "game", "g"), (2, "user", "v")], "id BIGINT, kind STRING, name STRING")
    components = spark.createDataFrame([(0, 0), (1, 0), (2, 2)], "id BIGINT, component BIGINT")
    found = {tuple(r) for r in rv.communities(vertices, components).collect()}
    assert found == {(0, 0, "user", "u", 1, 1), (0, 1, "game", "g", 1, 1), (2, 2, "user", "v", 1, 0)}


def test_communities_equal_components(spark, sf0001):
    found = {(r.id, r.component) for r in reviews.playtime_communities(spark, sf0001).collect()}
    assert found == {(r.id, r.component) for r in reviews.playtime_components(spark, sf0001).collect()}


def test_referrer_counters_hold_every_referred_click(spark, sf0001):
    rows = streams.click_stream_referrers(spark, sf0001).collect()
    assert sum(r.clicks for r in rows) == logs.referred_clicks(spark, sf0001).count() > 0
    assert all(r.row_key == f"{r.day:%Y%m%d}_{r.host}_{r.course_id}" for r in rows)


def test_recommendations_of_chosen_players(spark, sf0001):
    rows = models.player_recommendations(spark, sf0001, [1, 2, 2, -5], 4).orderBy("user_id", "rank").collect()
    assert [(r.user_id, r["rank"]) for r in rows] == [(p, k) for p in (1, 2) for k in (1, 2, 3, 4)]
    assert all(a.prediction >= b.prediction for a, b in zip(rows, rows[1:]) if a.user_id == b.user_id)
