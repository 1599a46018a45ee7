"""Near-duplicates by SimHash: fingerprints within a few bits of each other, found by covering masks.

With radius ``r``, every bit position gets a non-zero vector of ``r + 1``
bits. Mask ``v`` keeps the positions whose vector has an odd overlap with
``v``. Any ``r`` vectors miss some ``v`` entirely, so two fingerprints that
differ in at most ``r`` bits are equal under at least one of the
``2 ** (r + 1) - 1`` masks (Pagh, "CoveringLSH", 2018): no pair is missed.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.common import attach_groups, keep_rows, map_texts, stored
from playlens.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
BUCKET_ROWS = 2_048
_CHUNK = 1 << 16


def _fingerprint(text: bytes, words: int) -> tuple[int]:
    """The majority of each bit over the XXH64 hashes (seed 42) of all word shingles."""
    import xxhash

    found = text.lower().split()
    if not found:
        return (0,)
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(found))
    of = xxhash.xxh64_intdigest
    spans = zip(starts[:len(found) - width + 1].tolist(), ends[width - 1:].tolist(), strict=True)
    hashes = np.array([of(joined[a:b], 42) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[at:at + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return (int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0]),)


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)``: each whole text's 64-bit SimHash over shingles of ``words`` words.

    A-Z are lower-cased, words end at ASCII white space. A text with fewer
    words is one shingle; null, empty and blank texts have fingerprint zero.
    """
    return map_texts(docs, "bits bigint", lambda: lambda text: _fingerprint(text, words))


def covering_masks(radius: int, seed: int = 0) -> list[int]:
    """Masks of 64 bits, as signed numbers; ``seed`` deals the vectors to other positions."""
    vectors = 2 ** (radius + 1) - 1
    places = random.Random(seed).sample(range(64), 64)
    masks = [sum(1 << place for k, place in enumerate(places) if (k % vectors + 1 & v).bit_count() % 2)
             for v in range(1, vectors + 1)]
    return [mask - (mask >> 63 << 64) for mask in masks]


def _links_in_bucket(radius: int):
    """Links that join a bucket's fingerprints as their distances do: a tree for each cluster, not all pairs."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        left, out = np.unique(rows["bits"].to_numpy().astype(np.int64)), []
        while len(left) > 1:
            edge, left = left[:1], left[1:]
            while len(edge) and len(left):
                one, edge = edge[0], edge[1:]
                near = np.bitwise_count((left ^ one).view(np.uint64)) <= radius
                out += [(one, other) for other in left[near]]
                edge, left = np.concatenate((edge, left[near])), left[~near]
        return pd.DataFrame(out, columns=["src", "dst"], dtype=np.int64)

    return links


def near_links(distinct: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """``(src, dst)`` links between distinct ``bits``; fingerprints within ``radius`` are always connected.

    Buckets of two are compared in place. Buckets above ``BUCKET_ROWS`` are
    dealt out again by masks over other positions, so no task compares a large
    group with itself, and no candidate is dropped.
    """
    rows, found, level = distinct.select("bits", F.lit(0).cast("bigint").alias("bucket")), [], 0
    while True:
        masked = F.array(*[F.col("bits").bitwiseAND(F.lit(mask)) for mask in covering_masks(radius, level)])
        dealt = rows.select("bits", "bucket", F.posexplode(masked).alias("mask", "masked")).select(
            "bits", F.xxhash64("bucket", "mask", "masked").alias("bucket"))
        sizes = stored(dealt.groupBy("bucket").agg(
            F.count(F.lit(1)).alias("n"), F.min("bits").alias("src"), F.max("bits").alias("dst")).filter("n > 1"), "buckets")
        found.append(sizes.filter((F.col("n") == 2) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= radius))
                     .select("src", "dst"))
        found.append(dealt.join(sizes.filter((F.col("n") > 2) & (F.col("n") <= BUCKET_ROWS)), "bucket", "left_semi")
                     .groupBy("bucket").applyInPandas(_links_in_bucket(radius), "src bigint, dst bigint"))
        large = sizes.filter(F.col("n") > BUCKET_ROWS)
        if large.isEmpty():
            break
        rows, level = stored(dealt.join(large, "bucket", "left_semi"), "large"), level + 1
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def near_groups(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """``(doc_id, bits, component_id)``: the smallest ``doc_id`` reachable over links of at most ``radius`` bits.

    Documents with equal fingerprints are one vertex, so copies add no links.
    A document without near-duplicates is its own component.
    """
    marked = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")), "distinct")
    links = stored(near_links(distinct, radius).distinct(), "links")
    joined, _ = connected_components(links, distinct.select(F.col("bits").alias("id")))
    classes = distinct.join(joined, F.col("bits") == F.col("id"))
    firsts = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    of = classes.join(firsts, "component").select("bits", "n", "component_id")
    return attach_groups(marked, of, "bits", "n").select("doc_id", "bits", "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id; all columns kept."""
    return keep_rows(docs, lambda rows: near_groups(rows).filter(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_copy_report(docs: DataFrame) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its near-duplicate group."""
    return near_groups(docs).select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
