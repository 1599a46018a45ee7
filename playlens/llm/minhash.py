"""Near-duplicates by the overlap of their word shingles: MinHash finds candidates, Bayesian tests thin them out, full sets decide.

A text's sketch has 96 minima of 16 bits, four to a band of 64 bits. Texts
that share a band are candidates. A pair's minima are compared 16 at a time;
it is given up once it is improbable that its shingles overlap enough
(Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search", 2012). What remains is compared on the shingles themselves.

Links are looked for in two steps, so that a large group of near copies needs
no comparison of all its pairs. First every text of a band is compared with
one leader, another one in each band, which joins most of a group. Then only
texts of one band that are still in different groups are compared.
"""

from __future__ import annotations

import functools
import math
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.common import map_texts, stored
from playlens.llm.words import run_hashes, word_hashes
from playlens.operators.graph import connected_components

SHINGLE_WORDS = 4
LIKENESS = 80
#: Chance of giving up a pair that is alike enough, at each test.
MISS = 1e-6
BANDS, BAND_ROWS = 24, 4
BATCH = 16
TILE_ROWS = 1_024
_MINIMA = BANDS * BAND_ROWS
_CHUNK = 4_096


def _sketcher(words: int):
    """A function from a text to its number of distinct shingles and its sketch."""
    rng = np.random.default_rng(17)
    turns, steps = rng.integers(0, 1 << 64, (2, _MINIMA, 1), np.uint64)
    steps |= np.uint64(1)

    def sketch(text: bytes) -> tuple[int, list[int]]:
        hashes = word_hashes(text.lower())
        runs = np.unique(run_hashes(hashes, max(1, min(words, len(hashes)))))
        lows = np.full(_MINIMA, -1, np.int64).view(np.uint64)
        for at in range(0, len(runs), _CHUNK):
            lows = np.minimum(lows, ((runs[at:at + _CHUNK] ^ turns) * steps).min(axis=1))
        return len(runs), lows.astype(np.uint16).view(np.int64).tolist()

    return sketch


def shingles(text: bytes, words: int) -> set[tuple[bytes, ...]]:
    """The distinct runs of ``words`` lower-cased words; a shorter text is one run, a blank one has none."""
    found = text.lower().split()
    width = min(words, len(found))
    return set(zip(*(found[k:len(found) - width + k + 1] for k in range(width))))


def alike(one: set, other: set, likeness: int) -> bool:
    """Whether the sets overlap by at least ``likeness`` percent of their union."""
    if 100 * min(len(one), len(other)) < likeness * max(len(one), len(other)):
        return False
    both = len(one & other)
    return 100 * both >= likeness * (len(one) + len(other) - both)


@functools.cache
def least_matches(likeness: int, miss: float) -> list[tuple[int, int]]:
    """For each number of compared minima, the fewest matches at which a pair goes on.

    From a uniform prior, ``m`` matches among ``n`` minima leave the chance
    ``P(Binomial(n + 1, t) <= m)`` that the similarity is ``t`` or more.
    """
    t, out = likeness / 100, []
    for n in range(BATCH, _MINIMA + 1, BATCH):
        chance, m = (1 - t) ** (n + 1), 0
        while chance < miss:
            m += 1
            chance += math.comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
        out.append((n, m))
    return out


def _promising(one: np.ndarray, other: np.ndarray, tests: list[tuple[int, int]]) -> np.ndarray:
    """Positions of the pairs of sketches that pass every test; each test sees only what passed before."""
    left, matches, start = np.arange(len(other)), np.zeros(len(other), np.int64), 0
    for n, least in tests:
        same = (one if len(one) == 1 else one[left])[:, start:n] == other[left, start:n]
        matches = matches + same.sum(axis=1)
        going = matches >= least
        left, matches, start = left[going], matches[going], n
    return left


def _minima(sketches: pd.Series) -> np.ndarray:
    return np.stack(sketches.to_list()).view(np.uint16) if len(sketches) else np.empty((0, _MINIMA), np.uint16)


def _sketch_pairs(tests: list[tuple[int, int]]):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.iloc[_promising(_minima(rows["one"]), _minima(rows["other"]), tests)][["src", "dst"]]

    return run


def _text_pairs(words: int, likeness: int):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cached = functools.lru_cache(64)(lambda text: shingles(text, words))
        for rows in batches:
            yes = [alike(cached(bytes(a)), cached(bytes(b)), likeness) for a, b in zip(rows["one"], rows["other"])]
            yield rows[np.array(yes, bool)][["src", "dst"]]

    return run


def _open_pairs(rows: pd.DataFrame, tests: list[tuple[int, int]]) -> Iterator[tuple[int, np.ndarray]]:
    """Each row with the later ones that may be alike, belong to another group and share no earlier band."""
    bands, band = np.stack(rows["sketch"].to_list()), int(rows["band"].iloc[0])
    minima, groups, tiles = bands.view(np.uint16), rows["component"].to_numpy(), rows["tile"].to_numpy()
    within = tiles.min() == tiles.max()
    for at in range(len(rows) - 1):
        far = groups[at + 1:] != groups[at]
        others = np.flatnonzero(far if within else far & (tiles[at + 1:] != tiles[at])) + at + 1
        others = others[_promising(minima[at:at + 1], minima[others], tests)]
        yield at, others[~(bands[others, :band] == bands[at, :band]).any(axis=1)]


def _rows_to_compare(tests: list[tuple[int, int]]):
    """Rows of a group that have a partner to be compared with on full sets."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        chosen = np.zeros(len(rows), bool)
        for at, others in _open_pairs(rows, tests):
            if len(others):
                chosen[at] = chosen[others] = True
        return rows[chosen]

    return run


def _links_in_group(tests: list[tuple[int, int]], words: int, likeness: int):
    """Confirmed links that join groups; a pair whose groups are joined by now is not compared any more."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        texts, nodes, groups, out = rows["text"].to_list(), rows["node"].to_numpy(), rows["component"].to_numpy().copy(), []
        cached = functools.lru_cache(TILE_ROWS)(lambda at: shingles(bytes(texts[at]), words))
        for at, others in _open_pairs(rows, tests):
            for other in others.tolist():
                if groups[at] != groups[other] and alike(cached(at), cached(other), likeness):
                    out.append((nodes[at], nodes[other]))
                    groups[groups == groups[other]] = groups[at]
        return pd.DataFrame(out, columns=["src", "dst"], dtype=np.int64)

    return run


def _with_both(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """``pairs`` with the ``column`` of both ends as ``one`` and ``other``."""
    for end, name in (("src", "one"), ("dst", "other")):
        pairs = pairs.join(values.select(F.col("node").alias(end), F.col(column).alias(name)), end)
    return pairs


def _text_key() -> F.Column:
    upper = string.ascii_uppercase
    return F.unhex(F.sha2(F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), upper, upper.lower()), 256))


def _texts_of(docs: DataFrame, nodes: DataFrame, chosen: DataFrame) -> DataFrame:
    """``(node, text)`` for the ``chosen`` nodes: one whole text of each."""
    wanted = nodes.join(chosen.distinct(), "node").select("digest", "node")
    return docs.select(_text_key().alias("digest"), F.col("text").cast("string").cast("binary").alias("text")).join(
        wanted, "digest").groupBy("node").agg(F.first("text").alias("text"))


def _tiles(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Bands that still hold several groups, dealt to tasks of at most twice ``TILE_ROWS`` rows.

    In a large band, texts of its largest group only meet the others: every
    two tiles meet in one task, except two of that group.
    """
    rows = members.join(groups, "node")
    parts = rows.groupBy("band", "value", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = parts.groupBy("band", "value").agg(
        F.count(F.lit(1)).alias("parts"), F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("largest")).filter("parts > 1")
    small, most = F.col("n") <= TILE_ROWS, F.col("largest.n")
    inner = F.when(small, 0).otherwise(F.ceil(most / TILE_ROWS))
    outer = F.when(small, 1).otherwise(F.ceil((F.col("n") - most) / TILE_ROWS))
    mixed = mixed.select("band", "value", F.col("largest.component").alias("major"), inner.alias("inner"), outer.alias("outer"))
    is_major = (F.col("component") == F.col("major")) & (F.col("inner") > 0)
    dealt = F.xxhash64("node")
    tile = F.when(is_major, F.pmod(dealt, F.greatest("inner", F.lit(1)))).otherwise(F.col("inner") + F.pmod(dealt, "outer"))
    first = F.when(is_major, F.col("inner")).otherwise(0)
    return rows.join(mixed, ["band", "value"]).withColumn("tile", tile.cast("bigint")).withColumn(
        "met", F.explode(F.sequence(first.cast("bigint"), (F.col("inner") + F.col("outer") - 1).cast("bigint")))).select(
        "band", "value", F.least("tile", "met").alias("low"), F.greatest("tile", "met").alias("high"), "tile", "node", "component")


def near_links(docs: DataFrame, nodes: DataFrame, words: int, likeness: int, miss: float) -> DataFrame:
    """``(src, dst)`` links between ``nodes`` that join all texts that a chain of similar texts connects."""
    tests = least_matches(likeness, miss)
    bands = nodes.select("node", F.posexplode("sketch").alias("band", "value"))
    # Another leader in each band: a text that is too far from one may be close to the next.
    shared = bands.groupBy("band", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("node", F.xxhash64("node", "band")).alias("leader")).filter("n > 1").drop("n")
    members = stored(bands.join(shared, ["band", "value"]), "members")
    pairs = members.filter("node != leader").select(F.least("node", "leader").alias("src"), F.greatest("node", "leader").alias("dst")).distinct()
    ends = "src bigint, dst bigint"
    likely = stored(_with_both(pairs, nodes, "sketch").mapInPandas(_sketch_pairs(tests), ends), "likely")
    texts = stored(_texts_of(docs, nodes, likely.select(F.explode(F.array("src", "dst")).alias("node"))), "texts")
    links = stored(_with_both(likely, texts, "text").mapInPandas(_text_pairs(words, likeness), ends), "links")

    joined, _ = connected_components(links, nodes.select(F.col("node").alias("id")))
    tiles = _tiles(members.drop("leader"), stored(joined.select(F.col("id").alias("node"), "component"), "joined"))
    place = ["band", "value", "low", "high"]
    rows = tiles.join(nodes.select("node", "sketch"), "node")
    left = stored(rows.groupBy(place).applyInPandas(_rows_to_compare(tests), rows.schema), "left")
    texts = _texts_of(docs, nodes, left.select("node"))
    more = left.join(texts, "node").groupBy(place).applyInPandas(_links_in_group(tests, words, likeness), ends)
    return links.unionByName(stored(more, "more_links"))


def near_groups(docs: DataFrame, words: int = SHINGLE_WORDS, likeness: int = LIKENESS, miss: float = MISS) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: the smallest ``doc_id`` reachable over texts that share enough shingles.

    Two texts are linked if their sets of ``words``-word shingles overlap by
    ``likeness`` percent of their union. Null, empty and blank texts have no
    shingles and are linked with nothing. Rows with equal texts are one
    vertex, so repeated rows and rows with repeated or null ids belong
    together; a group of null ids only has a null ``component_id``.
    """
    named = docs.select(F.struct("doc_id", _text_key().alias("digest")).alias("doc_id"), "text")
    marked = stored(map_texts(named, "n_shingles bigint, sketch array<bigint>", lambda: _sketcher(words)).select(
        "doc_id.*", "n_shingles", "sketch"), "sketches")
    nodes = stored(marked.filter("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.first("sketch").alias("sketch")).withColumn("node", F.monotonically_increasing_id()), "nodes")
    links = near_links(docs, nodes, words, likeness, miss)
    joined, _ = connected_components(links, nodes.select(F.col("node").alias("id")))
    classes = nodes.select("digest", "first", F.col("node").alias("id")).join(joined, "id")
    firsts = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    found = classes.join(firsts, "component").select("digest", "component_id", F.lit(True).alias("found"))
    return marked.drop("sketch").join(found, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("found"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_copy_report(docs: DataFrame) -> DataFrame:
    """Every document with its group of near-duplicates; the one with the smallest id is kept."""
    return near_groups(docs).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
