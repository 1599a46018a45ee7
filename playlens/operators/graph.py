"""Property graphs as two DataFrames: ``vertices(id, ...)`` and ``edges(src, dst, ...)``.

Degrees, filters, subgraphs, triplets and weakly connected components, all as
joins and aggregations, so they scale with the edge table rather than with
one machine's memory.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)


def vertices_of(edges: DataFrame) -> DataFrame:
    """Distinct endpoints, each with attribute 1."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.distinct().withColumn("attr", F.lit(1))


def make_graph(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A graph whose vertex table also holds every edge endpoint missing from ``vertices``."""
    missing = vertices_of(edges).select("id").join(vertices.select("id"), "id", "left_anti")
    return vertices.unionByName(missing, allowMissingColumns=True), edges


def filter_vertices(vertices: DataFrame, predicate: Column) -> DataFrame:
    """Vertices matching ``predicate`` (count them with ``.count()``)."""
    return vertices.filter(predicate)


def filter_edges(edges: DataFrame, predicate: Column) -> DataFrame:
    """Edges matching ``predicate``, on ids or attributes."""
    return edges.filter(predicate)


def map_graph(vertices: DataFrame, edges: DataFrame, vertex_cols: dict | None = None,
              edge_cols: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Rewrite vertex and edge attributes, keeping the structure."""
    return (vertices.withColumns(vertex_cols) if vertex_cols else vertices,
            edges.withColumns(edge_cols) if edge_cols else edges)


def degrees(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """In, out and total degree per vertex, counting edge rows; zeros are filled.

    Each edge contributes one row per endpoint, summed with partial
    aggregation, so a vertex followed from everywhere costs one row per map task.
    """
    ends = edges.select(
        F.explode(F.array(
            F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        )).alias("e")
    ).select("e.*")
    deg = ends.groupBy("id").agg(F.sum("i").cast("bigint").alias("in_degree"),
                                 F.sum("o").cast("bigint").alias("out_degree"))
    if vertices is not None:
        deg = vertices.select("id").join(deg, "id", "left").fillna(0, ["in_degree", "out_degree"])
    return deg.withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def max_degree(deg: DataFrame) -> DataFrame:
    """The vertex with the highest in, out and total degree, ties by lowest id."""
    best = deg.agg(*[
        F.max(F.struct(F.col(c).alias("d"), (-F.col("id")).alias("neg_id"))).alias(m)
        for m, c in (("in", "in_degree"), ("out", "out_degree"), ("total", "degree"))
    ])
    rows = best.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), (-F.col(f"{m}.neg_id")).alias("id"), F.col(f"{m}.d").alias("degree"))
        for m in ("in", "out", "total")
    ])).alias("r")).select("r.*")
    return rows.filter(F.col("id").isNotNull())


def balanced_vertices(deg: DataFrame) -> DataFrame:
    """Vertices whose in-degree equals their out-degree (0 = 0 included when zeros are filled)."""
    return deg.filter(F.col("in_degree") == F.col("out_degree")).select("id", F.col("in_degree").alias("degree"))


def subgraph(vertices: DataFrame, edges: DataFrame, vpred: Column | None = None,
             epred: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Vertices passing ``vpred`` and edges passing ``epred`` whose both ends pass.

    Isolated passing vertices stay.
    """
    kept_v = vertices.filter(vpred) if vpred is not None else vertices
    kept_e = edges.filter(epred) if epred is not None else edges
    ids = kept_v.select("id")
    kept_e = (kept_e.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
              .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return kept_v, kept_e


def prune_by_degree(vertices: DataFrame, edges: DataFrame, above: int) -> tuple[DataFrame, DataFrame]:
    """Keep vertices whose total degree is above ``above`` and the edges between them.

    One pass: degrees are not recomputed, so survivors may end below the
    threshold or isolated (this is not a k-core).
    """
    deg = degrees(edges)
    kept = vertices.join(deg.filter(F.col("degree") > above).select("id", "degree"), "id", "inner")
    return subgraph(kept, edges)


def triplets(edges: DataFrame, vertices: DataFrame, attrs: list[str]) -> DataFrame:
    """Edges with both endpoints' attributes (inner joins: unmatched ends drop the edge)."""
    src_v = vertices.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    dst_v = vertices.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return edges.join(src_v, "src").join(dst_v, "dst")


def join_vertices(vertices: DataFrame, values: DataFrame, column: str, default) -> DataFrame:
    """Attach ``values(id, column)`` to every vertex; unmatched vertices take ``default``."""
    return vertices.join(values.select("id", column), "id", "left").withColumn(
        column, F.coalesce(F.col(column), F.lit(default))
    )


def top_in_neighbour(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Each vertex's follower with the highest in-degree (ties: lowest id), or NULL."""
    followers = edges.filter(F.col("src") != F.col("dst")).select(
        F.col("dst").alias("id"), F.col("src").alias("follower")
    ).distinct()
    in_deg = degrees(edges).select(F.col("id").alias("follower"), F.col("in_degree").alias("f_in"))
    scored = followers.join(in_deg, "follower")
    best = scored.groupBy("id").agg(
        F.max(F.struct(F.col("f_in"), (-F.col("follower")).alias("neg"))).alias("b")
    ).select("id", (-F.col("b.neg")).alias("top_follower"), F.col("b.f_in").alias("top_follower_in_degree"))
    return vertices.select("id").join(best, "id", "left")


def follow_suggestions(edges: DataFrame, top: int = 20) -> DataFrame:
    """``(id, rank, suggested, shared)``: vertices that many of a vertex's targets point to and it doesn't point to itself.

    ``shared`` is the number of such targets; ties go to the lower id. Paths
    through one target are counted in each task before they move, and a
    target with very many edges is split by the adaptive join.
    """
    e = edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    onward = e.select(F.col("src").alias("dst"), F.col("dst").alias("suggested"))
    shared = e.join(onward, "dst").filter(F.col("src") != F.col("suggested")).groupBy("src", "suggested").agg(
        F.count(F.lit(1)).alias("shared"))
    new = shared.join(e.withColumnRenamed("dst", "suggested"), ["src", "suggested"], "left_anti")
    order = Window.partitionBy("src").orderBy(F.desc("shared"), "suggested")
    return new.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        F.col("src").alias("id"), "rank", "suggested", "shared")


def two_hop_reach(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Per vertex, about how many distinct other vertices lie within two hops along edge direction.

    Each vertex has one distinct-count sketch of the vertices it points to;
    sketches are merged along edges, so the work grows with the edges and not
    with the pairs that meet at a hub. The standard error is 1.6%; counts of up
    to a few hundred are nearly always exact.
    """
    e = edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    direct = e.groupBy("src").agg(F.hll_sketch_agg("dst", 12).alias("found"))
    onward = e.join(direct.withColumnRenamed("src", "dst"), "dst").select("src", "found")
    reached = direct.unionByName(onward).groupBy("src").agg(
        F.hll_sketch_estimate(F.hll_union_agg("found")).alias("reach"))
    # A vertex that one of its targets points back to has found itself.
    mutual = e.join(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")), ["src", "dst"], "left_semi").select(
        "src", F.lit(1).alias("itself")).distinct()
    counts = reached.join(mutual, "src", "left").select(
        F.col("src").alias("id"), (F.col("reach") - F.coalesce("itself", F.lit(0))).alias("reach"))
    return vertices.select("id").join(counts, "id", "left").select(
        "id", F.coalesce(F.col("reach"), F.lit(0)).cast("bigint").alias("reach"))


def influence(edges: DataFrame, vertices: DataFrame, damping: float = 0.85, within: float = 0.01,
              steps: int = 8, max_rounds: int = 60) -> DataFrame:
    """``(id, influence)``: what each vertex has of its own, plus its share of the influence of those that point to it.

    ``influence(v) = (1 - damping) + damping * sum(influence(u) / edges leaving u)``
    over all edges from ``u`` to ``v``, within the relative error ``within``.
    Parallel edges count each, self-loops too. Influence is not normalised.

    Starting from the own part, values only grow, and each step passes on at
    most ``damping`` of what the last one added. So the growth of the total
    over one round of ``steps`` steps bounds all that is still missing, for
    every single vertex. Rounds are checkpointed; if the bound isn't met after
    ``max_rounds`` of them, an error is raised.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    leaving = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_all"))
    shares = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_n")).join(leaving, "src").select(
        "src", "dst", (damping * F.col("_n") / F.col("_all")).alias("share")).checkpoint(eager=True)
    own = vertices.select("id", F.lit(1 - damping).alias("influence")).distinct().checkpoint(eager=True)
    left = damping ** steps / (1 - damping ** steps)
    found, total = own, own.agg(F.sum("influence")).first()[0] or 0.0
    for _ in range(max_rounds):
        for _ in range(steps):
            passed = shares.join(found.withColumnRenamed("id", "src"), "src").select(
                F.col("dst").alias("id"), (F.col("share") * F.col("influence")).alias("influence"))
            found = own.unionByName(passed).groupBy("id").agg(F.sum("influence").alias("influence"))
        found, before = found.checkpoint(eager=True), total
        total = found.agg(F.sum("influence")).first()[0] or 0.0
        if (total - before) * left <= within * (1 - damping):
            return found
    raise RuntimeError(f"influence did not converge in {max_rounds * steps} steps")


# ------------------------------------------------------------- components
def _large_star(pairs: DataFrame) -> DataFrame:
    sym = pairs.select(F.col("a"), F.col("b")).unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = sym.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return sym.join(low, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(pairs: DataFrame) -> DataFrame:
    oriented = pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    low = oriented.groupBy("u").agg(F.min("v").alias("m"))
    linked = oriented.join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return linked.unionByName(own).filter(F.col("a") != F.col("b"))


def connected_components(edges: DataFrame, vertices: DataFrame, max_rounds: int = 64) -> tuple[DataFrame, int]:
    """Weakly connected components, each labelled by its lowest vertex id.

    Alternates the large-star and small-star steps of Kiveris et al.
    ("Connected Components in MapReduce and Beyond", SoCC 2014) until the
    edge set stops changing; that takes a number of rounds logarithmic in the
    component size, not its diameter. Every round is checkpointed to cut the
    lineage. Returns the ``(id, component)`` table and the number of rounds;
    not converging within ``max_rounds`` raises.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = (edges.filter(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
             .distinct().checkpoint(eager=True))
    rounds, size = 0, pairs.count()
    while True:
        rounds += 1
        if rounds > max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        nxt = _small_star(_large_star(pairs)).distinct().checkpoint(eager=True)
        # Both sets are distinct, so equal sizes and no new pair mean no change.
        nxt_size = nxt.count()
        same = nxt_size == size and nxt.join(pairs, ["a", "b"], "left_anti").limit(1).count() == 0
        pairs, size = nxt, nxt_size
        if same:
            break
    log.info("connected components converged after %d rounds", rounds)
    roots = pairs.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")) \
        .groupBy("id").agg(F.min("root").alias("root"))
    comp = vertices.select("id").distinct().join(roots, "id", "left").select(
        "id", F.coalesce(F.col("root"), F.col("id")).alias("component")
    )
    return comp, rounds


def extend_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` of a graph that has grown by ``edges``, from its components before.

    The new edges are drawn between the old components, and only that graph,
    no larger than the new edges, is solved. New vertices join in. Labels stay
    the lowest ids, as in a run over all edges.
    """
    ends = edges.join(components.select(F.col("id").alias("src"), F.col("component").alias("a")), "src", "left").join(
        components.select(F.col("id").alias("dst"), F.col("component").alias("b")), "dst", "left")
    between = ends.select(F.coalesce("a", "src").alias("src"), F.coalesce("b", "dst").alias("dst")).distinct()
    joined, _ = connected_components(between, vertices_of(between))
    added = vertices_of(edges).select("id").join(components, "id", "left_anti").select("id", F.col("id").alias("component"))
    renamed = joined.select(F.col("id").alias("component"), F.col("component").alias("_joined"))
    return components.unionByName(added).join(renamed, "component", "left").select(
        "id", F.coalesce("_joined", "component").alias("component"))


def component_members(components: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Per component: labelled member count and all label names sorted and comma-joined.

    Without ``labels``, the number of member vertices per component. The name
    list of a component is one value, so its size grows with the component;
    use ``components`` itself for very large components.
    """
    if labels is None:
        return components.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    joined = components.join(labels.select("id", "name"), "id", "inner")
    members = joined.select("component", "id").distinct().groupBy("component").agg(
        F.count(F.lit(1)).alias("members"))
    names = joined.filter(F.col("name").isNotNull()).groupBy("component").agg(
        F.array_join(F.array_sort(F.collect_list("name")), ",").alias("names"))
    return names.join(members, "component").select("component", "members", "names")
