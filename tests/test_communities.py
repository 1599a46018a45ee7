from collections import Counter, defaultdict

import pytest

from playlens.operators.communities import communities
from playlens.operators.graph import vertices_of
from playlens.plans import follow


def _links(pairs):
    near = defaultdict(set)
    for a, b in pairs:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    return near


def _modularity(near, of):
    twice = sum(map(len, near.values()))
    inside = sum(of[a] == of[b] for a in near for b in near[a])
    sizes = Counter()
    for a in near:
        sizes[of[a]] += len(near[a])
    return inside / twice - sum(n * n for n in sizes.values()) / twice ** 2


def _one_by_one(near):
    """The Louvain method on one machine: vertices move in turn, then communities are merged."""
    graph = {a: Counter(dict.fromkeys(bs, 1)) for a, bs in near.items()}
    of = {a: a for a in near}
    twice = sum(map(len, near.values()))
    while True:
        place, degree = {a: a for a in graph}, {a: sum(ws.values()) for a, ws in graph.items()}
        size, moved, any_move = Counter(degree), True, False
        while moved:
            moved = False
            for a, ws in graph.items():
                into = Counter({place[a]: 0})
                for b, w in ws.items():
                    if b != a:
                        into[place[b]] += w
                size[place[a]] -= degree[a]
                value = {c: w - degree[a] * size[c] / twice for c, w in into.items()}
                best = max(value, key=value.get)
                if value[best] > value[place[a]] + 1e-9:
                    place[a], moved, any_move = best, True, True
                size[place[a]] += degree[a]
        if not any_move:
            return of
        of = {a: place[c] for a, c in of.items()}
        merged = defaultdict(Counter)
        for a, ws in graph.items():
            for b, w in ws.items():
                merged[place[a]][place[b]] += w
        graph = merged


def _found(spark, pairs):
    edges = spark.createDataFrame(pairs, "src BIGINT, dst BIGINT")
    return communities(edges, vertices_of(edges)).collect()


def test_a_ring_of_groups(spark):
    groups = [range(10 * k, 10 * k + 10) for k in range(20)]
    pairs = [(a, b) for group in groups for a in group for b in group if a != b]
    pairs += [(10 * k, (10 * k + 15) % 200) for k in range(20)]
    assert sorted(_found(spark, pairs)) == [(a, group[0], 10) for group in groups for a in group]


def test_loops_repeats_and_no_links(spark):
    assert sorted(_found(spark, [(1, 1), (2, 3), (3, 2), (2, 3)])) == [(1, 1, 1), (2, 2, 2), (3, 2, 2)]
    assert _found(spark, [(4, 4)]) == [(4, 4, 1)]
    assert _found(spark, []) == []


def test_follow_communities(spark, sf001):
    near = _links(follow.read_edge_list(spark, sf001).select("src", "dst").collect())
    rows = follow.follow_communities(spark, sf001).collect()
    of = {r.id: r.community for r in rows}
    assert len(of) == len(rows) and near.keys() <= of.keys()
    assert all(of[a] == a for a in of.keys() - near.keys())
    assert _modularity(near, of) >= 0.95 * _modularity(near, _one_by_one(near))
    groups = defaultdict(set)
    for a, c in of.items():
        groups[c].add(a)
    assert all(r.members == len(groups[r.community]) for r in rows)
    for lowest, group in groups.items():
        assert lowest == min(group)
        seen, todo = {lowest}, [lowest]
        while todo:
            new = (near[todo.pop()] & group) - seen
            seen |= new
            todo += new
        assert seen == group


def test_unsettled_communities_are_an_error(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3)], "src BIGINT, dst BIGINT")
    with pytest.raises(RuntimeError, match="settle"):
        communities(edges, vertices_of(edges), max_steps=2)
