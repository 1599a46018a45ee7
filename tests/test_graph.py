"""Graph operators on small graphs built here, and components against a union-find."""


from playlens.operators import graph as g
from playlens.plans import follow


def _components_by_union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src BIGINT, dst BIGINT")


def test_components_example(spark):
    edges = _edges(spark, [(2, 1), (4, 1), (1, 2), (6, 3), (7, 3), (7, 6), (6, 7), (3, 7)])
    comp, _ = g.connected_components(edges, g.vertices_of(edges))
    assert dict(comp.collect()) == {1: 1, 2: 1, 4: 1, 3: 3, 6: 3, 7: 3}


def test_long_chain_converges(spark):
    pairs = [(i + 1, i) for i in range(1, 1000)] + [(5000, 5000)]
    edges = _edges(spark, pairs)
    comp, rounds = g.connected_components(edges, g.vertices_of(edges))
    got = dict(comp.collect())
    assert set(got.values()) == {1, 5000}
    assert len(got) == 1001
    assert rounds < 40


def test_non_convergence_is_an_error(spark):
    edges = _edges(spark, [(i + 1, i) for i in range(1, 200)])
    try:
        g.connected_components(edges, g.vertices_of(edges), max_rounds=1)
    except RuntimeError:
        return
    raise AssertionError("expected an error")


def test_follow_components_match_union_find(spark, data_root):
    for sf in ("sf0.01", "odd"):
        base = f"{data_root}/{sf}"
        edges = follow._edges(spark, base).select("src", "dst").collect()
        want = _components_by_union_find([(r.src, r.dst) for r in edges])
        got = dict(follow.follow_components(spark, base).collect())
        assert got == want


def test_component_members_names(spark):
    edges = _edges(spark, [(1, 2), (2, 3), (4, 5)])
    comp, _ = g.connected_components(edges, g.vertices_of(edges))
    labels = spark.createDataFrame([(1, "b"), (3, "a"), (3, None), (4, None), (9, "z")], "id BIGINT, name STRING")
    got = {r.component: (r.members, r.names) for r in g.component_members(comp, labels).collect()}
    assert got == {1: (2, "a,b")}


def test_prune_is_one_pass(spark):
    edges = _edges(spark, [(1, 2), (2, 3), (3, 4)])
    kept, kept_edges = g.prune_by_degree(g.vertices_of(edges), edges, 1)
    assert sorted(r.id for r in kept.collect()) == [2, 3]
    assert [(r.src, r.dst) for r in kept_edges.collect()] == [(2, 3)]


def test_degrees_fill_zeros_and_self_loops(spark):
    edges = _edges(spark, [(1, 1), (1, 2)])
    deg = {r.id: (r.in_degree, r.out_degree, r.degree) for r in g.degrees(edges, g.vertices_of(edges)).collect()}
    assert deg == {1: (1, 2, 3), 2: (1, 0, 1)}


def test_edge_line_parsing(spark):
    # made-up edge lines covering the accepted and rejected forms
    lines = spark.createDataFrame(
        [(0, "1 2"), (1, "1\t2"), (2, " 1   2 "), (3, "abc 12"), (4, "1 2 3"), (5, "# note"), (6, "   "), (7, None)],
        "line_no BIGINT, value STRING",
    )
    from playlens.sources.feeds import parse_edge_lines

    rows = {r.line_no: (r.src, r.dst, r.reason) for r in parse_edge_lines(lines).collect()}
    assert rows[0][:2] == rows[1][:2] == rows[2][:2] == (1, 2)
    assert rows[3][2] and rows[4][2]
    assert 5 not in rows and 6 not in rows and 7 not in rows


def test_label_parsing(spark):
    lines = spark.createDataFrame([(0, '7,"Doe, J"'), (1, "8,"), (2, "9, Bob "), (3, "x,Bad")],
                                  "line_no BIGINT, value STRING")
    from playlens.sources.feeds import accepted, parse_label_lines

    rows = {r.line_no: (r.id, r.name) for r in accepted(parse_label_lines(lines)).collect()}
    assert rows == {0: (7, "Doe, J"), 1: (8, None), 2: (9, " Bob ")}


def _property_graph(spark):
    # a small property graph: people with ages, and weighted "likes" edges
    vertices = spark.createDataFrame([(1, "Alice", 28), (2, "Bob", 27), (3, "Charlie", 65), (4, "David", 42),
                                      (5, "Ed", 55), (6, "Fran", 50)], "id BIGINT, name STRING, age INT")
    edges = spark.createDataFrame([(2, 1, 7), (2, 4, 2), (3, 2, 4), (3, 6, 3), (4, 1, 1), (5, 2, 2), (5, 3, 8),
                                   (5, 6, 3)], "src BIGINT, dst BIGINT, attr INT")
    return g.make_graph(vertices, edges)


def test_property_graph_operators(spark):
    from pyspark.sql import functions as F

    vertices, edges = _property_graph(spark)
    deg = {r.id: (r.in_degree, r.out_degree) for r in g.degrees(edges, vertices).collect()}
    assert deg == {1: (2, 0), 2: (2, 2), 3: (1, 2), 4: (1, 1), 5: (0, 3), 6: (2, 0)}
    assert sorted(r.id for r in g.balanced_vertices(g.degrees(edges, vertices)).collect()) == [2, 4]
    assert g.filter_vertices(vertices, F.col("age") > 30).count() == 4
    assert g.filter_edges(edges, F.col("src") > F.col("dst")).count() == 5
    sub_v, sub_e = g.subgraph(vertices, edges, vpred=F.col("age") >= 30)
    assert sub_v.count() == 4 and sub_e.count() == 3
    trip = g.triplets(edges.filter(F.col("attr") > 5), vertices, ["name"])
    assert sorted((r.src_name, r.dst_name) for r in trip.collect()) == [("Bob", "Alice"), ("Ed", "Charlie")]
    mv, me = g.map_graph(vertices, edges, {"age": F.col("age") + 1}, {"attr": F.col("attr") * 2})
    assert mv.agg(F.sum("age")).first()[0] == 267 + 6 and me.agg(F.sum("attr")).first()[0] == 60
    top = {r.measure: (r.id, r.degree) for r in g.max_degree(g.degrees(edges, vertices)).collect()}
    assert top == {"in": (1, 2), "out": (5, 3), "total": (2, 4)}


def test_make_graph_adds_missing_endpoints(spark):
    vertices = spark.createDataFrame([(1, "a")], "id BIGINT, name STRING")
    edges = spark.createDataFrame([(1, 2), (3, 1)], "src BIGINT, dst BIGINT")
    full, _ = g.make_graph(vertices, edges)
    assert sorted(r.id for r in full.collect()) == [1, 2, 3]


def test_upsert_by_key_replaces_and_is_idempotent(spark):
    from playlens.sinks.files import upsert_by_key

    table = spark.createDataFrame([("a", 1), ("b", 2)], "k STRING, v INT")
    updates = spark.createDataFrame([("b", 20), ("c", 30)], "k STRING, v INT")
    once = upsert_by_key(table, updates, ["k"])
    twice = upsert_by_key(once, updates, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [("a", 1), ("b", 20), ("c", 30)]


def test_filter_counts_on_a_collaboration_graph(spark):
    from pyspark.sql import functions as F

    # the small collaboration graph of the Spark graph-processing guide
    vertices = spark.createDataFrame([(3, "rxin", "student"), (7, "jgonzal", "postdoc"), (5, "franklin", "prof"),
                                      (2, "istoica", "prof")], "id BIGINT, name STRING, pos STRING")
    edges = spark.createDataFrame([(3, 7, "collab"), (5, 3, "advisor"), (2, 5, "colleague"), (5, 7, "pi")],
                                  "src BIGINT, dst BIGINT, attr STRING")
    assert g.filter_vertices(vertices, F.col("pos") == "postdoc").count() == 1
    assert g.filter_edges(edges, F.col("src") < F.col("dst")).count() == 3


def test_component_sizes_without_labels(spark):
    edges = _edges(spark, [(1, 2), (2, 3), (4, 5)])
    comp, _ = g.connected_components(edges, g.vertices_of(edges))
    assert sorted(tuple(r) for r in g.component_members(comp).collect()) == [(1, 3), (4, 2)]


def test_edge_list_and_label_files(spark, scratch_dir):
    from playlens.sources.connectors import read_edge_list_file, read_label_file

    # made-up follow lines and player names, in the formats the readers accept
    with open(f"{scratch_dir}/follows.txt", "w") as f:
        f.write("# follows\n2 1\n4 1\n1 2\n6 3\n7 3\n7 6\n6 7\n3 7\n\nbad line\n")
    with open(f"{scratch_dir}/users.txt", "w") as f:
        f.write('1,Ann\n2,"Bo, B"\n3,Cy\n4,Di\n6,Ed\n7,Fa\nx,bad\n')
    edges, vertices = read_edge_list_file(spark, f"{scratch_dir}/follows.txt")
    assert edges.count() == 8 and vertices.count() == 6
    comp, _ = g.connected_components(edges, vertices)
    labels = read_label_file(spark, f"{scratch_dir}/users.txt")
    got = {r.component: r.names for r in g.component_members(comp, labels).collect()}
    assert got == {1: "Ann,Bo, B,Di", 3: "Cy,Ed,Fa"}


def test_influence_example(spark):
    edges = _edges(spark, [(1, 3), (2, 3), (3, 4)])
    found = dict(g.influence(edges, g.vertices_of(edges)).collect())
    assert {k: round(v, 5) for k, v in found.items()} == {1: 0.15, 2: 0.15, 3: 0.405, 4: 0.49425}


def test_influence_solves_its_equation(spark, sf001):
    import numpy as np

    edges = follow.read_edge_list(spark, sf001).select("src", "dst")
    # A player whom everyone else follows, and who is stuck in a loop of two, besides self-follows and repeated follows.
    hub = _edges(spark, [(k, -1) for k in range(-900, -1)] + [(-1, -2), (-2, -1), (-1, -1), (-5, -1)])
    edges = edges.unionByName(hub)
    pairs = np.array(edges.collect())
    ids, places = np.unique(pairs, return_inverse=True)
    src, dst = places.reshape(pairs.shape).T
    matrix = np.zeros((len(ids), len(ids)))
    np.add.at(matrix, (dst, src), 0.85 / np.bincount(src, minlength=len(ids))[src])
    want = np.linalg.solve(np.eye(len(ids)) - matrix, np.full(len(ids), 0.15))
    found = dict(g.influence(edges, g.vertices_of(edges)).collect())
    assert sorted(found) == ids.tolist()
    got = np.array([found[i] for i in ids.tolist()])
    assert (abs(got / want - 1) < 0.01).all()
    assert (got[~np.isin(np.arange(len(ids)), dst)] == got.min()).all()
    assert abs(got.min() - 0.15) < 1e-12


def test_influence_without_convergence_is_an_error(spark):
    import pytest

    edges = _edges(spark, [(1, 2), (2, 1)])
    with pytest.raises(RuntimeError, match="converge"):
        g.influence(edges, g.vertices_of(edges), steps=1, max_rounds=2)
    none = _edges(spark, [])
    assert g.influence(none, g.vertices_of(none)).count() == 0


def test_components_of_a_growing_graph(spark, scratch_dir):
    from playlens.streaming.jobs import FollowBatch, component_snapshot

    # Batches that join old components, bring lower ids, repeat edges, and add nothing.
    batches = [[(5, 6), (8, 9), (20, 20)], [(6, 9), (30, 31)], [(2, 31), (1, 9), (5, 6)], [], [(20, 2), (40, 41), (41, 20)]]
    pairs, run = [], FollowBatch(scratch_dir)

    def land(number):
        lines = [(k, f"{a} {b}") for k, (a, b) in enumerate(batches[number])]
        run(spark.createDataFrame(lines, "line_no BIGINT, value STRING"), number)

    for number, batch in enumerate(batches):
        land(number)
        pairs += batch
        assert dict(component_snapshot(spark, scratch_dir).collect()) == _components_by_union_find(pairs)
    land(4)
    assert dict(component_snapshot(spark, scratch_dir).collect()) == _components_by_union_find(pairs)
