"""Communities of a graph: groups with many more links inside than their sizes alone would explain.

The Louvain method (Blondel et al., 2008) as joins and aggregations. Vertices
move to the neighbouring community that raises modularity most; then each
community becomes one vertex of a smaller graph, and the moves start again.
All vertices are judged at once. Steps take turns in allowing only moves to
communities with lower or with higher ids, so that neighbours can't keep
swapping places.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators.graph import connected_components
from playlens.session import run_dir

log = logging.getLogger(__name__)

#: Moves of a level end when modularity has grown by less than this in each of so many steps.
LEAST_GAIN = 5e-3
PATIENCE = 2


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: its size is then known, so small tables join by broadcast."""
    path = f"{run_dir(df.sparkSession, 'communities')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _moved(links: DataFrame, place: DataFrame, total: float, step: int) -> DataFrame:
    """One step: ``place`` with new communities, and in ``was`` and ``held`` the old one and the links into it."""
    sizes = place.groupBy("community").agg(F.sum("degree").alias("size"))
    near = links.filter("id <> other").join(place.select(F.col("id").alias("other"), "community"), "other").select(
        "id", "community", "weight")
    own = place.select("id", "community", F.lit(0).cast("bigint").alias("weight"))
    options = near.unionByName(own).groupBy("id", "community").agg(F.sum("weight").alias("weight")).join(
        sizes, "community").join(place.select("id", "degree", F.col("community").alias("was")), "id")
    stays = F.col("community") == F.col("was")
    others = F.col("size") - F.when(stays, F.col("degree")).otherwise(0)
    value = F.col("weight") - F.col("degree") * others / F.lit(total)
    judged = options.withColumn("value", value).groupBy("id", "degree", "was").agg(
        F.max(F.struct("value", (-F.col("community")).alias("low"))).alias("best"),
        F.max(F.when(stays, F.col("value"))).alias("stay"), F.max(F.when(stays, F.col("weight"))).alias("held"))
    turn = -F.col("best.low") > F.col("was") if step % 2 else -F.col("best.low") < F.col("was")
    moves = (F.col("best.value") > F.col("stay") + 1e-9) & turn
    return judged.select("id", "degree", F.when(moves, -F.col("best.low")).otherwise(F.col("was")).alias("community"),
                         "was", "held")


def _settle(links: DataFrame, max_steps: int) -> tuple[DataFrame, float]:
    """``(id, community)`` once moves no longer raise modularity, and that modularity."""
    loop = F.when(F.col("id") == F.col("other"), F.col("weight")).otherwise(0)
    place = _stored(links.groupBy("id").agg(F.sum("weight").alias("degree"), F.sum(loop).alias("loops"))
                    .withColumn("community", F.col("id")), "place")
    total, loops = place.agg(F.sum("degree"), F.sum("loops")).first()
    best, found, since = float("-inf"), None, 0
    for step in range(max_steps):
        place = _stored(_moved(links, place, total, step), "place")
        held, squares = place.groupBy("was").agg(F.sum("held").alias("held"), F.sum("degree").cast("double").alias("size")).agg(
            F.sum("held"), F.sum(F.col("size") * F.col("size"))).first()
        modularity = (held + loops) / total - squares / total ** 2
        since = 0 if modularity > best + LEAST_GAIN else since + 1
        if modularity > best:
            best, found = modularity, place.select("id", F.col("was").alias("community"))
        if since >= PATIENCE:
            log.info("communities settled after %d steps at modularity %.4f", step + 1, best)
            return found, best
    raise RuntimeError(f"communities did not settle in {max_steps} steps")


def communities(edges: DataFrame, vertices: DataFrame, max_steps: int = 100) -> DataFrame:
    """``(id, community, members)``: each vertex with the lowest id and the size of its community.

    Two different vertices are linked if an edge joins them in either
    direction; parallel edges make one link, self-loops none. A vertex
    without links is alone. Communities are connected: one that moves have
    torn apart is split, which only raises modularity. If a level doesn't
    settle within ``max_steps`` steps, an error is raised.
    """
    pairs = _stored(edges.filter("src <> dst").select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct(), "pairs")
    links = pairs.select(F.explode(F.array(F.struct(F.col("src").alias("id"), F.col("dst").alias("other")),
                                           F.struct(F.col("dst").alias("id"), F.col("src").alias("other")))).alias("l")
                         ).select("l.*", F.lit(1).cast("bigint").alias("weight"))
    member, reached = vertices.select("id", F.col("id").alias("community")).distinct(), float("-inf")
    while not pairs.isEmpty():
        place, modularity = _settle(links, max_steps)
        if modularity <= reached + LEAST_GAIN:
            break
        reached = modularity
        renamed = place.select(F.col("id").alias("community"), F.col("community").alias("joined"))
        member = _stored(member.join(renamed, "community", "left").select(
            "id", F.coalesce("joined", "community").alias("community")), "member")
        towards = place.select(F.col("id").alias("other"), F.col("community").alias("towards"))
        links = _stored(links.join(place, "id").join(towards, "other").groupBy(
            F.col("community").alias("id"), F.col("towards").alias("other")).agg(F.sum("weight").alias("weight")), "links")
    inside = pairs.join(member.select(F.col("id").alias("src"), "community"), "src").join(
        member.select(F.col("id").alias("dst"), "community"), ["dst", "community"]).select("src", "dst")
    found, _ = connected_components(inside, member)
    found = _stored(found.withColumnRenamed("component", "community"), "found")
    return found.join(found.groupBy("community").agg(F.count(F.lit(1)).alias("members")), "community").select(
        "id", "community", "members")
