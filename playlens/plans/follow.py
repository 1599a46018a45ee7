"""Follow-graph jobs: edge lists, labels, degrees, subgraphs and components."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators import graph as g
from playlens.operators.communities import communities
from playlens.session import run_dir
from playlens.sinks.files import write_parquet
from playlens.sources.feeds import accepted, parse_edge_lines, parse_label_lines, rejects
from playlens.sources.tables import read_table

FOLLOW_EDGES_SQL = r"""
WITH lines AS (
  SELECT line_no, value FROM follow_edges
  WHERE value IS NOT NULL AND NOT regexp_full_match(value, '\s*') AND NOT starts_with(value, '#')
), edges AS (
  SELECT line_no,
         TRY_CAST(regexp_extract(value, '^\s*([+-]?[0-9]+)\s+([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS src,
         TRY_CAST(regexp_extract(value, '^\s*([+-]?[0-9]+)\s+([+-]?[0-9]+)\s*$', 2) AS BIGINT) AS dst
  FROM lines WHERE regexp_full_match(value, '\s*[+-]?[0-9]+\s+[+-]?[0-9]+\s*')
), verts AS (
  SELECT src AS id FROM edges UNION SELECT dst FROM edges
), deg AS (
  SELECT v.id, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree,
         coalesce(i.n, 0) + coalesce(o.n, 0) AS degree
  FROM verts v
  LEFT JOIN (SELECT dst AS id, count(*) AS n FROM edges GROUP BY dst) i ON v.id = i.id
  LEFT JOIN (SELECT src AS id, count(*) AS n FROM edges GROUP BY src) o ON v.id = o.id
), label_parts AS (
  SELECT line_no, value,
         regexp_extract(value, '^("(?:[^"]|"")*"|[^,]*)(?:,("(?:[^"]|"")*"|[^,]*))?', ['i', 'n']) AS m
  FROM player_labels WHERE value IS NOT NULL
), labels AS (
  SELECT line_no, TRY_CAST(trim(m.i) AS BIGINT) AS id,
         CASE WHEN starts_with(m.n, '"') THEN nullif(replace(m.n[2:-2], '""', '"'), '')
              ELSE nullif(m.n, '') END AS name
  FROM label_parts WHERE TRY_CAST(trim(m.i) AS BIGINT) IS NOT NULL
)
"""
READ_EDGE_LIST_SQL = FOLLOW_EDGES_SQL + "SELECT line_no, src, dst FROM edges"
READ_VERTEX_LABELS_SQL = FOLLOW_EDGES_SQL + "SELECT line_no, id, name FROM labels"
DEGREES_SQL = FOLLOW_EDGES_SQL + "SELECT id, in_degree, out_degree, degree FROM deg"
BALANCED_VERTICES_SQL = FOLLOW_EDGES_SQL + "SELECT id, in_degree AS degree FROM deg WHERE in_degree = out_degree"
MAX_DEGREE_SQL = FOLLOW_EDGES_SQL + """
SELECT * FROM (SELECT 'in' AS measure, id, in_degree AS degree FROM deg ORDER BY in_degree DESC, id LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'out', id, out_degree FROM deg ORDER BY out_degree DESC, id LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'total', id, degree FROM deg ORDER BY degree DESC, id LIMIT 1)"""
PRUNE_BY_DEGREE_SQL = FOLLOW_EDGES_SQL + "SELECT id, degree FROM deg WHERE degree > 6"
TRIPLETS_SQL = FOLLOW_EDGES_SQL + """
SELECT e.line_no, e.src, e.dst, s.name AS src_name, d.name AS dst_name
FROM edges e JOIN labels s ON e.src = s.id JOIN labels d ON e.dst = d.id WHERE e.src <> e.dst"""
TOP_IN_NEIGHBOUR_SQL = FOLLOW_EDGES_SQL + """
, f AS (SELECT DISTINCT dst AS id, src AS follower FROM edges WHERE src <> dst),
best AS (
  SELECT f.id, arg_max(f.follower, (d.in_degree, -f.follower)) AS top_follower, max(d.in_degree) AS top_follower_in_degree
  FROM f JOIN deg d ON d.id = f.follower GROUP BY f.id
)
SELECT v.id, b.top_follower, b.top_follower_in_degree FROM verts v LEFT JOIN best b ON v.id = b.id"""
LABELLED_SUBGRAPH_SQL = FOLLOW_EDGES_SQL + """
, named AS (SELECT DISTINCT id FROM labels WHERE name IS NOT NULL)
SELECT line_no, src, dst FROM edges
WHERE src <> dst AND src IN (SELECT id FROM named) AND dst IN (SELECT id FROM named)"""
JOIN_VERTICES_SQL = FOLLOW_EDGES_SQL + """
SELECT v.id, coalesce(min(l.name), 'unknown') AS name FROM verts v LEFT JOIN labels l ON v.id = l.id GROUP BY v.id"""
FOLLOW_GRAPH_COUNTS_SQL = FOLLOW_EDGES_SQL + """
SELECT (SELECT count(*) FROM verts) AS vertices, (SELECT count(*) FROM edges) AS edges,
       (SELECT count(*) FROM edges WHERE src < dst) AS forward_edges,
       (SELECT count(*) FROM edges WHERE src = dst) AS self_loops,
       (SELECT count(DISTINCT v.id) FROM verts v JOIN labels l ON v.id = l.id WHERE l.name IS NOT NULL)
         AS labelled_vertices"""
FOLLOW_SUGGESTIONS_SQL = FOLLOW_EDGES_SQL + """
, e AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst)
SELECT a.src AS id, (row_number() OVER (PARTITION BY a.src ORDER BY count(*) DESC, b.dst))::INTEGER AS rank,
       b.dst AS suggested, count(*) AS shared
FROM e a JOIN e b ON a.dst = b.src WHERE a.src <> b.dst AND (a.src, b.dst) NOT IN (SELECT (src, dst) FROM e)
GROUP BY a.src, b.dst QUALIFY rank <= 20"""
FOLLOW_COMPONENTS_SQL = FOLLOW_EDGES_SQL.replace("WITH lines AS", "WITH RECURSIVE lines AS") + """
, und AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
reach(id, c) AS (SELECT id, id FROM verts UNION SELECT u.b, r.c FROM reach r JOIN und u ON u.a = r.id),
comp AS (SELECT id, min(c) AS component FROM reach GROUP BY id)
"""
COMPONENTS_SQL = FOLLOW_COMPONENTS_SQL + "SELECT id, component FROM comp"
COMPONENT_MEMBERS_SQL = FOLLOW_COMPONENTS_SQL + """
SELECT c.component, count(DISTINCT c.id) AS members, string_agg(l.name, ',' ORDER BY l.name) AS names
FROM comp c JOIN labels l ON l.id = c.id GROUP BY c.component HAVING count(l.name) > 0"""


def _edges(spark: SparkSession, base: str) -> DataFrame:
    return accepted(parse_edge_lines(read_table(spark, base, "follow_edges")))


def _labels(spark: SparkSession, base: str) -> DataFrame:
    return accepted(parse_label_lines(read_table(spark, base, "player_labels")))


def read_edge_list(spark: SparkSession, base: str) -> DataFrame:
    """Accepted edge lines; the vertex table and the rejected lines are written beside them."""
    parsed = parse_edge_lines(read_table(spark, base, "follow_edges"))
    out = run_dir(spark, "follow_graph")
    write_parquet(rejects(parsed, "line_no"), f"{out}/rejects")
    edges = accepted(parsed)
    write_parquet(g.vertices_of(edges), f"{out}/vertices")
    return edges


def read_vertex_labels(spark: SparkSession, base: str) -> DataFrame:
    """Player labels ``(line_no, id, name)`` read as CSV; an empty name is NULL."""
    return _labels(spark, base)


def degrees(spark: SparkSession, base: str) -> DataFrame:
    """In, out and total degree of every follow-graph vertex, zeros included."""
    edges = _edges(spark, base)
    return g.degrees(edges, g.vertices_of(edges))


def max_degree(spark: SparkSession, base: str) -> DataFrame:
    """The vertex with the highest in, out and total degree (ties: lowest id)."""
    return g.max_degree(degrees(spark, base))


def balanced_vertices(spark: SparkSession, base: str) -> DataFrame:
    """Vertices whose in-degree equals their out-degree."""
    return g.balanced_vertices(degrees(spark, base))


def prune_by_degree(spark: SparkSession, base: str, above: int = 6) -> DataFrame:
    """Vertices with total degree above the threshold; their edge table is written beside them."""
    edges = _edges(spark, base)
    kept, kept_edges = g.prune_by_degree(g.vertices_of(edges), edges, above)
    write_parquet(kept_edges, f"{run_dir(spark, 'pruned_follow_graph')}/edges")
    return kept.select("id", "degree")


def triplets(spark: SparkSession, base: str) -> DataFrame:
    """Follow edges (self-follows excluded) with both endpoints' label names."""
    edges = _edges(spark, base).filter(F.col("src") != F.col("dst"))
    labels = _labels(spark, base).select("id", "name")
    out = g.triplets(edges, labels, ["name"])
    return out.select("line_no", "src", "dst", "src_name", "dst_name")


def top_in_neighbour(spark: SparkSession, base: str) -> DataFrame:
    """Each player's follower with the most followers of their own, or none."""
    edges = _edges(spark, base)
    return g.top_in_neighbour(edges, g.vertices_of(edges))


def labelled_subgraph(spark: SparkSession, base: str) -> DataFrame:
    """Edges between players with a named label, self-follows excluded; the passing
    vertices (isolated ones included) are written as the vertex table."""
    edges = _edges(spark, base)
    named = _labels(spark, base).filter(F.col("name").isNotNull()).select("id").distinct()
    vertices = g.vertices_of(edges).join(named, "id", "left_semi")
    kept_v, kept_e = g.subgraph(vertices, edges, epred=F.col("src") != F.col("dst"))
    write_parquet(kept_v, f"{run_dir(spark, 'labelled_subgraph')}/vertices")
    return kept_e.select("line_no", "src", "dst")


def join_vertices(spark: SparkSession, base: str) -> DataFrame:
    """Every vertex with its smallest label name, or ``unknown``."""
    edges = _edges(spark, base)
    names = _labels(spark, base).groupBy("id").agg(F.min("name").alias("name"))
    return g.join_vertices(g.vertices_of(edges).select("id"), names, "name", "unknown")


def follow_graph_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counts of vertices, edges, forward edges, self-loops and labelled vertices."""
    edges = _edges(spark, base)
    verts = g.vertices_of(edges)
    named = _labels(spark, base).filter(F.col("name").isNotNull()).select("id").distinct()
    e = edges.agg(
        F.count(F.lit(1)).alias("edges"),
        F.count(F.when(F.col("src") < F.col("dst"), 1)).alias("forward_edges"),
        F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("self_loops"),
    )
    v = verts.agg(F.count(F.lit(1)).alias("vertices"))
    lv = verts.join(named, "id", "left_semi").agg(F.count(F.lit(1)).alias("labelled_vertices"))
    # Three one-row aggregates folded into one row.
    parts = v.unionByName(e, allowMissingColumns=True).unionByName(lv, allowMissingColumns=True)
    return parts.agg(*[F.max(c).alias(c) for c in
                       ("vertices", "edges", "forward_edges", "self_loops", "labelled_vertices")])


def follow_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """For each player, the players followed by many of those whom they already follow."""
    return g.follow_suggestions(_edges(spark, base))


def follow_reach(spark: SparkSession, base: str) -> DataFrame:
    """Per player, about how many other players are within two follow hops: the reach
    of what the player shares, as a distinct count with a standard error of 1.6%."""
    edges = _edges(spark, base)
    return g.two_hop_reach(edges, g.vertices_of(edges))


def player_influence(spark: SparkSession, base: str) -> DataFrame:
    """How influential each player is: follows by influential players weigh more, and
    a player's influence is split among all whom they follow."""
    edges = _edges(spark, base)
    return g.influence(edges, g.vertices_of(edges))


def follow_communities(spark: SparkSession, base: str) -> DataFrame:
    """Close-knit groups of players, where weakly connected components lump nearly everyone together."""
    edges = _edges(spark, base)
    return communities(edges, g.vertices_of(edges))


def follow_components(spark: SparkSession, base: str) -> DataFrame:
    """Weakly connected components of the follow graph, labelled by their lowest id."""
    edges = _edges(spark, base)
    comp, rounds = g.connected_components(edges, g.vertices_of(edges))
    return comp


def component_members(spark: SparkSession, base: str) -> DataFrame:
    """Identity merging: per component, the labelled members and their sorted names."""
    edges = _edges(spark, base)
    comp, _ = g.connected_components(edges, g.vertices_of(edges))
    return g.component_members(comp, _labels(spark, base))
