"""Near-duplicates by shared shingles against a comparison of all pairs."""

import random

import numpy as np
import pytest

from playlens.llm import minhash


def plain_groups(rows):
    sets = []
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets.append((i, {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()))
    label = list(range(len(sets)))
    for a, (_, one) in enumerate(sets):
        for b, (_, other) in enumerate(sets[:a]):
            if one and 100 * len(one & other) >= 80 * len(one | other):
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    firsts = {}
    for (i, _), group in zip(sets, label):
        firsts[group] = min(firsts.get(group, i), i)
    return {i: (len(found), firsts[group], i == firsts[group]) for (i, found), group in zip(sets, label)}


def by_id(df):
    return {row[0]: tuple(row[1:]) for row in df.collect()}


@pytest.fixture(scope="module")
def edited():
    """Copies of one text with a few words changed each, many just below the threshold, and chains of growing texts."""
    rng = random.Random(2)
    base = [f"w{k}" for k in rng.choices(range(900), k=120)]
    rows = []
    for _ in range(150):
        words = list(base)
        for at in rng.sample(range(120), rng.randrange(9)):
            words[at] = f"new{rng.randrange(50)}"
        rows.append(" ".join(words))
    rows += [" ".join(f"c{k}" for k in range(n)) for n in range(5, 90, 4)]
    rows += ["one two", "ONE  two", "one", "two one", *rows[:3], " ", None]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("tile", [1_024, 16])
def test_groups_equal_those_of_all_pairs(spark, edited, monkeypatch, tile):
    monkeypatch.setattr(minhash, "TILE_ROWS", tile)
    docs = spark.createDataFrame(edited, "doc_id bigint, text string").repartition(4)
    want = plain_groups(edited)
    assert 5 < len({component for _, component, _ in want.values()}) < 100
    assert by_id(minhash.near_copy_report(docs)) == want


def test_odd_texts(odd_rows, odd_docs):
    assert by_id(minhash.near_copy_report(odd_docs)) == plain_groups(odd_rows)


def test_empty_table_and_awkward_ids(no_docs, awkward_docs):
    assert minhash.near_copy_report(no_docs).count() == 0
    found = sorted(map(tuple, minhash.near_copy_report(awkward_docs).collect()), key=str)
    assert found == [(1, 42, 1, True), (1, 42, 1, True), (2, 1, 2, True), (2, 1, 2, True), (3, 0, 3, True), (None, 42, 1, False)]


def test_tests_rarely_lose_a_similar_pair():
    rng = np.random.default_rng(4)
    tests = minhash.least_matches(80, 1e-6)
    one = rng.integers(0, 1 << 16, (20_000, 96), np.uint16)
    for similarity, low, high in ((0.8, 20_000, 20_000), (0.3, 0, 20)):
        other = np.where(rng.random(one.shape) < similarity, one, one + np.uint16(1))
        assert low <= len(minhash._promising(one, other, tests)) <= high
