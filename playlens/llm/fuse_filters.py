"""Static binary-fuse filters: a compact, read-only answer to "may this digest be in the snapshot?".

Each digest belongs to one slot in each of three neighbouring segments, and
the three slots' fingerprints XOR to the digest's own fingerprint (Graf and
Lemire, "Binary Fuse Filters", 2022). A stored digest always passes; another
one passes with a chance of 1 in 65,536. Snapshots are split into buckets by
digest, one small filter each, so building and screening run bucket by bucket.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_ROWS = 16_384
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _spread(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-mixed 64-bit values of the keys for one seed."""
    x = keys + np.uint64(seed * int(_MIX) % (1 << 64))
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _slots(mixed: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """The three slots of each key, one in each of three consecutive segments."""
    first = (mixed >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
    within = [(mixed >> np.uint64(shift)) % np.uint64(segment) for shift in (0, 16, 33)]
    return np.stack([(first + np.uint64(k)) * np.uint64(segment) + within[k] for k in range(3)]).astype(np.int64)


def build_filter(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """``(seed, segment, segments, fingerprints)`` of a filter that holds ``keys`` (distinct, unsigned 64-bit).

    Slots that hold one key are peeled off in rounds; assigning fingerprints
    in the opposite order makes every key's three slots agree. A seed for
    which peeling gets stuck is replaced by the next.
    """
    n = len(keys)
    segment = 1 << max(2, int(math.log(max(n, 2)) / math.log(3.33) + 2.25))
    segments = max(1, math.ceil(n * max(1.15, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2))) / segment) - 2) + 1
    for seed in range(1, 1_000):
        mixed = _spread(keys, seed)
        slots = _slots(mixed, segment, segments)
        size = (segments + 2) * segment
        degree = np.bincount(slots.ravel(), minlength=size)
        holds = np.bincount(slots.ravel(), np.tile(np.arange(n), 3), minlength=size)  # sums of key numbers
        peeled, left = [], n
        while left:
            single = np.flatnonzero(degree == 1)
            if not len(single):
                break
            gone, at = np.unique(holds[single].astype(np.int64), return_index=True)
            peeled.append((gone, single[at]))
            left -= len(gone)
            freed = slots[:, gone].ravel()
            np.subtract.at(degree, freed, 1)
            np.subtract.at(holds, freed, np.tile(gone, 3))
        if not left:
            table = np.zeros(size, np.uint16)
            marks = mixed.astype(np.uint16)
            for gone, at in reversed(peeled):
                table[at] = marks[gone] ^ table[slots[0, gone]] ^ table[slots[1, gone]] ^ table[slots[2, gone]]
            return seed, segment, segments, table.tobytes()
    raise ValueError("no seed gives a filter; the keys are not distinct")


def may_hold(keys: np.ndarray, seed: int, segment: int, segments: int, fingerprints: bytes) -> np.ndarray:
    """For each key whether the filter may hold it; never false for a key that it does hold."""
    table, mixed = np.frombuffer(fingerprints, np.uint16), _spread(keys, seed)
    a, b, c = _slots(mixed, segment, segments)
    return table[a] ^ table[b] ^ table[c] ^ mixed.astype(np.uint16) == 0


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket")


def _key():
    """The first eight bytes of a digest as a number."""
    return F.conv(F.hex(F.substring("digest", 1, 8)), 16, -10).cast("bigint").alias("key")


def snapshot_filters(digests: DataFrame, buckets: int) -> DataFrame:
    """One filter for each of ``buckets`` parts of a snapshot's distinct digests; empty parts have none."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        found = build_filter(np.unique(rows["key"].to_numpy()).astype(np.int64).view(np.uint64))
        return pd.DataFrame([(rows["bucket"].iloc[0], *found)],
                            columns=["bucket", "seed", "segment", "segments", "fingerprints"])

    return digests.select(_bucket(buckets), _key()).groupBy("bucket").applyInPandas(
        build, "bucket bigint, seed int, segment int, segments int, fingerprints binary")


def screen(digests: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """``(digest, maybe)``: whether each distinct incoming digest passes the snapshot's filter."""
    def test(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if found.empty or rows.empty:
            return rows[["digest"]].assign(maybe=False)
        one = found.iloc[0]
        keys = rows["key"].to_numpy().astype(np.int64).view(np.uint64)
        return rows[["digest"]].assign(
            maybe=may_hold(keys, int(one.seed), int(one.segment), int(one.segments), one.fingerprints))

    return digests.select("digest", _bucket(buckets), _key()).groupBy("bucket").cogroup(
        filters.groupBy("bucket")).applyInPandas(test, "digest binary, maybe boolean")
