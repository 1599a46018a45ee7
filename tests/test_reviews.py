"""Review graph jobs against a plain-Python walk over the same rows."""

import re

import pyarrow.parquet as pq
import pytest

from playlens.functions.text import SCRAPED_NAME_PUNCTUATION
from playlens.plans import reviews

KEEP = re.compile("[^一-龥a-zA-Z0-9 ]")


def _clean_rows(path):
    rows = []
    for r in pq.read_table(path).to_pylist():
        author = r["author"] or {}
        if author.get("user_id") is None:
            continue
        name = (r["game"] or {}).get("name")
        game = KEEP.sub("", name) if name is not None else None
        if not game:
            continue
        rows.append((r["seq"], author["user_id"], game, author.get("playtime_forever"), KEEP.sub("", r["review"] or "")))
    return sorted(rows)


def _brute_graph(rows):
    ids, weight, kind = {}, {}, {}
    for seq, user, game, playtime, text in rows:
        for key in (("user", user), ("game", game)):
            if key not in ids:
                ids[key] = len(ids) + 1
            weight[key] = weight.get(key, 0) + 1
    latest = {}
    for seq, user, game, playtime, text in rows:
        latest[(user, game)] = (text, playtime)
    edges = {(ids[("user", u)], ids[("game", g)]): (u, g, t, p) for (u, g), (t, p) in latest.items()}
    return ids, weight, edges


def _prune(ids, weight, edges, need_text, w_above=10, d_above=6):
    byid = {v: k for k, v in ids.items()}
    kept = {e: v for e, v in edges.items()
            if (not need_text or v[2] != "") and weight[byid[e[0]]] > w_above and weight[byid[e[1]]] > w_above}
    deg = {}
    for s, d in kept:
        deg[s] = deg.get(s, 0) + 1
        deg[d] = deg.get(d, 0) + 1
    strong = {v for v, n in deg.items() if n > d_above}
    return {e: v for e, v in kept.items() if e[0] in strong and e[1] in strong}, {v: deg[v] for v in strong}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_review_graph_matches_walk(spark, data_root, sf):
    base = f"{data_root}/{sf}"
    rows = _clean_rows(f"{base}/api_reviews.parquet")
    ids, weight, edges = _brute_graph(rows)

    got_v = {(r.id, r.kind, r.name, r.weight) for r in reviews.review_vertices(spark, base).collect()}
    want_v = {(i, k, n, weight[(k, n)]) for (k, n), i in ids.items()}
    assert got_v == want_v

    got_e = {(r.src, r.dst, r.text, r.playtime) for r in reviews.review_edges(spark, base).collect()}
    assert got_e == {(s, d, v[2], v[3]) for (s, d), v in edges.items()}

    kept, deg = _prune(ids, weight, edges, need_text=True)
    got = {(r.src, r.dst, r.user_id, r.game, r.text) for r in reviews.review_graph(spark, base).collect()}
    assert got == {(s, d, v[0], v[1], v[2]) for (s, d), v in kept.items()}
    got_rv = {(r.id, r.degree) for r in reviews.review_graph_vertices(spark, base).collect()}
    assert got_rv == set(deg.items())

    kept_p, _ = _prune(ids, weight, edges, need_text=False)
    got_p = {(r.src, r.dst, r.playtime) for r in reviews.playtime_graph(spark, base).collect()}
    assert got_p == {(s, d, v[3]) for (s, d), v in kept_p.items()}


def test_repeat_review_weights(spark):
    # made-up reviews: one user reviews one game twice, the second time with punctuation only
    rows = [(1, ("g1", "Game A"), ("u1", 1, 1, 5), "fine", True, 0, 0, 0, 0),
            (2, ("g1", "Game A"), ("u1", 1, 1, 7), "!!!", True, 0, 0, 0, 0)]
    from playlens.operators import reviews as rv
    from playlens.sources.tables import API_REVIEW_SCHEMA

    df = spark.createDataFrame(rows, API_REVIEW_SCHEMA)
    clean = rv.clean_api_reviews(df)
    vertices = rv.review_vertices(clean)
    assert sorted((r.kind, r.weight) for r in vertices.collect()) == [("game", 2), ("user", 2)]
    edges = rv.review_edges(clean, vertices).collect()
    assert [(e.text, e.playtime) for e in edges] == [("", 7)]
    kept_v, kept_e = rv.prune_review_graph(vertices, rv.review_edges(clean, vertices), 0, 0)
    assert kept_e.count() == 0


def test_clean_scraped_reviews(spark, data_root):
    base = f"{data_root}/odd"
    punct = set(" " + SCRAPED_NAME_PUNCTUATION)
    want = set()
    for r in pq.read_table(f"{base}/scraped_reviews.parquet").to_pylist():
        user = re.sub("[^一-龥a-zA-Z0-9]", "", (r["user"] or {}).get("name") or "")
        if not user:
            continue
        game = "".join(c for c in (r["game"]["name"] or "") if c not in punct) if r["game"]["name"] is not None else None
        text = KEEP.sub("", r["content"].replace("<br>", ""))
        h = re.sub("[一-龥, ]", "", r["hours"])
        hours = float(h) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", h) else None
        want.add((r["seq"], user, game, text, hours))
    got = {tuple(r) for r in reviews.clean_scraped_reviews(spark, base).collect()}
    assert got == want


def test_gexf_parses_and_keeps_labels(spark, scratch_dir):
    import glob
    import xml.etree.ElementTree as ET

    from playlens.sinks.gexf import gexf_rows, write_gexf

    vertices = spark.createDataFrame([(1, "user", 'a<b"&', 3), (2, "game", "G & co", 9)],
                                     "id BIGINT, kind STRING, name STRING, weight BIGINT")
    edges = spark.createDataFrame([(1, 2, "good <3")], "src BIGINT, dst BIGINT, text STRING")
    path = f"{scratch_dir}/g.gexf"
    write_gexf(gexf_rows(vertices, edges, "text", positions=True), path, partitions=3)
    doc = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{path}/part-*")))
    root = ET.fromstring(doc)
    ns = {"g": "http://www.gexf.net/1.2draft"}
    labels = {n.get("id"): n.get("label") for n in root.iter("{http://www.gexf.net/1.2draft}node")}
    assert labels == {"1": 'a<b"&', "2": "G & co"}
    edge = root.find(".//g:edge", ns)
    assert (edge.get("source"), edge.get("target"), edge.get("label")) == ("1", "2", "good <3")


def test_store_graph_vertices_rerun_adds_nothing(spark, data_root, scratch_dir):
    base = f"{data_root}/sf0.01"
    target = f"{scratch_dir}/vertices"
    first = sorted(reviews.store_graph_vertices(spark, base, target).collect())
    second = sorted(reviews.store_graph_vertices(spark, base, target).collect())
    assert first == second and len(first) == len({r.verticeId for r in first})


def test_competition_salting_keeps_counts(spark, data_root):
    from playlens.operators import reviews as rv
    from playlens.sources.tables import read_table

    base = f"{data_root}/sf0.01"
    raw = read_table(spark, base, "api_reviews")
    plain = {tuple(r) for r in rv.game_competition(raw, slice_games=10**9).collect()}
    sliced = {tuple(r) for r in rv.game_competition(raw, slice_games=2).collect()}
    assert plain == sliced and len(plain) > 0


def test_gexf_export_of_the_review_graphs(spark, data_root, scratch_dir):
    import glob
    import xml.etree.ElementTree as ET

    base = f"{data_root}/sf0.01"
    target = f"{scratch_dir}/gexf"
    reviews.graph_gexf_export(spark, base, target).count()
    ns = "{http://www.gexf.net/1.2draft}"
    for name, vertices, edges in (
        ("review", reviews.review_graph_vertices(spark, base).count(), reviews.review_graph(spark, base).count()),
        ("playtime", reviews.store_graph_vertices(spark, base).count(), reviews.playtime_graph(spark, base).count()),
    ):
        doc = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{target}/{name}.gexf/part-*")))
        root = ET.fromstring(doc)
        assert len(list(root.iter(f"{ns}node"))) == vertices
        assert len(list(root.iter(f"{ns}edge"))) == edges
