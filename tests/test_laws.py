"""Laws of approximate and round-trip jobs."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playlens.operators import activity as act
from playlens.plans import activity, reviews
from playlens.sources.feeds import accepted, parse_activity


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_reach_within_bounds(spark, data_root, sf):
    base = f"{data_root}/{sf}"
    exact = defaultdict(set)
    rows = defaultdict(int)
    for r in pq.read_table(f"{base}/api_reviews.parquet").to_pylist():
        gid = r["game"]["id"]
        rows[gid] += 1
        if r["author"] and r["author"]["user_id"] is not None:
            exact[gid].add(r["author"]["user_id"])
    got = {r.game_id: (r.reviews, r.reviewers) for r in reviews.approx_game_reach(spark, base).collect()}
    assert set(got) == set(rows)
    for gid, (n, approx) in got.items():
        e = len(exact[gid])
        assert n == rows[gid]
        assert abs(approx - e) <= (3 if e <= 100 else 0.1 * e)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, data_root, sf):
    base = f"{data_root}/{sf}"
    plays = defaultdict(list)
    for r in activity._records(spark, base).filter((F.col("behavior") == "play") & F.col("duration").isNotNull()) \
            .select("game", "duration").collect():
        plays[r.game].append(r.duration)
    for r in activity.approx_playtime_quantiles(spark, base).collect():
        values = sorted(plays[r.game])
        n = len(values)
        assert r.plays == n
        slack = max(1, 0.01 * n)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_export_feed_round_trip(spark, data_root):
    base = f"{data_root}/odd"
    records = activity._records(spark, base)
    lines = act.feed_lines(records).select("seq", F.lit(None).cast("timestamp").alias("received_at"),
                                          F.col("line").alias("value"))
    again = accepted(parse_activity(lines)).drop("received_at")
    cols = ["seq", "user", "game", "behavior", "duration"]
    assert sorted(again.select(*cols).collect()) == sorted(records.select(*cols).collect())


def test_document_append_is_idempotent(spark, scratch_dir):
    from playlens.sinks.files import append_documents

    docs = spark.createDataFrame([(1, "a"), (2, "b")], "verticeId BIGINT, name STRING")
    target = f"{scratch_dir}/docs"
    append_documents(docs, target, "verticeId", "verticeId BIGINT, name STRING")
    append_documents(docs, target, "verticeId", "verticeId BIGINT, name STRING")
    assert sorted(spark.read.schema("verticeId BIGINT, name STRING").json(target).collect()) == sorted(docs.collect())


def test_copy_refuses_its_source(spark, data_root):
    base = f"{data_root}/sf0.001"
    with pytest.raises(ValueError):
        reviews.copy_collection(spark, base, target=f"{base}/api_reviews.parquet")


def test_kth_smallest_matches_sorting(spark):
    import random

    from playlens.operators.ids import kth_smallest

    rng = random.Random(5)
    values = rng.sample(range(-10**12, 10**12), 5000) + [7] * 3
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "seq BIGINT")
    ordered = sorted(values)
    for k in (1, 2, 10, 2500, 4999, 5003):
        assert kth_smallest(df, "seq", k, buckets=16, small=50) == ordered[k - 1]
    assert kth_smallest(df, "seq", 5004) is None


def test_kth_smallest_with_heavy_duplicates(spark):
    from pyspark.sql import functions as F

    from playlens.operators.ids import kth_smallest

    df = spark.range(200000).select((F.col("id") % 3).alias("v"))
    assert [kth_smallest(df, "v", k, buckets=16, small=10) for k in (1, 66667, 66668, 200000)] == [0, 0, 1, 2]
