"""What every quality filter removes, in each order in which the filters can be applied.

A document is a mask of the filters that it fails. Every mask has one large
integer whose 64-bit fields hold its outcome after each step of each order.
Adding the integers of a part's documents counts all outcomes at once.
"""

from __future__ import annotations

import functools
import hashlib
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.llm.common import map_texts

FILTERS = "ABCDE"
UPPER, MARKS = bytes(range(65, 91)), b"#$%&*|"
_LATER_BYTES = bytes(range(0x80, 0xC0))
_KEPT, _REMOVED, _REDUNDANT = range(3)


def _failures(text: bytes) -> tuple[int, bytes]:
    """Bits 0 to 3: too short, repetitive, loud, holds marks; and the text's SHA-256."""
    words = text.split()
    upper, points = len(text) - len(text.translate(None, UPPER)), len(text.translate(None, _LATER_BYTES))
    fails = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * upper > 10 * points,
             len(text.translate(None, MARKS)) < len(text))
    return sum(fail << bit for bit, fail in enumerate(fails)), hashlib.sha256(text).digest()


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, mask, good, toxic, n)``: documents of each language by the filters that they fail.

    Bits of ``mask``: A under 100 words, B under 80% distinct words, C over 10%
    capitals A-Z, D holds one of ``#$%&*|``, E a copy of a document with a
    smaller id. One row of each group of equal texts is no copy, also where
    ids are null or repeated. A null text is empty, a null language is ``''``.
    Documents without a label are neither good nor toxic; of several labels
    of one id, any counts.
    """
    named = docs.select(F.struct("doc_id", F.coalesce("lang", F.lit("")).alias("part")).alias("doc_id"), "text")
    marked = map_texts(named, "mask int, digest binary", lambda: _failures).select("doc_id.*", "mask", "digest")
    judged = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = marked.join(judged, "doc_id", "left").fillna(False, ["good", "toxic"])
    # Copies become a few rows before they meet, so a large group of them costs no more than a small one.
    copies = rows.groupBy("digest", "part", "mask", "good", "toxic").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic")
    originals = F.when(F.row_number().over(order) == 1, 1).otherwise(0)
    repeated = F.col("mask").bitwiseOR(F.lit(1 << FILTERS.index("E")))
    split = F.explode(F.array(F.struct("mask", F.col("originals").cast("bigint").alias("n")),
                              F.struct(repeated.alias("mask"), (F.col("n") - F.col("originals")).alias("n"))))
    return copies.withColumn("originals", originals).select("part", "good", "toxic", split.alias("s")).groupBy(
        "part", "s.mask", "good", "toxic").agg(F.sum("s.n").alias("n")).filter("n > 0")


@functools.cache
def packed_outcomes(mask: int, filters: str) -> int:
    """One where a document with ``mask`` is kept, removed or redundantly caught, for each order and step."""
    out = np.zeros((3, *_shape(filters)), "<u8")
    for row, order in enumerate(permutations(range(len(filters)))):
        gone = False
        for step, bit in enumerate(order):
            fails = bool(mask >> bit & 1)
            if fails or not gone:
                out[_REDUNDANT if gone else _REMOVED if fails else _KEPT, row, step] = 1
            gone |= fails
    return int.from_bytes(out.tobytes(), "little")


@functools.cache
def _shape(filters: str) -> tuple[int, int]:
    return sum(1 for _ in permutations(filters)), len(filters)


def _unpacked(total: int, filters: str) -> np.ndarray:
    shape = (3, *_shape(filters))
    return np.frombuffer(total.to_bytes(8 * int(np.prod(shape)), "little"), "<u8").reshape(shape).astype(np.int64)


def audit_filters(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, from the counts of ``failure_counts``.

    ``removed``: documents that this step removes; ``redundant``: those that
    fail its filter but were removed before; ``unique_fails``: those that fail
    no other filter; ``shapley``: what its filter removes, over all orders.
    A part has at most four rows per mask here, whatever its size.
    """
    orders = ["".join(order) for order in permutations(filters)]
    steps = len(filters)

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        def total(chosen: pd.DataFrame) -> np.ndarray:
            return _unpacked(sum(int(n) * packed_outcomes(int(mask), filters) for mask, n in zip(chosen["mask"], chosen["n"])), filters)

        every, good, toxic = total(rows), total(rows[rows["good"]]), total(rows[rows["toxic"]])
        letters = np.array([list(order) for order in orders])
        removed = {name: every[_REMOVED][letters == name] for name in filters}
        # The last filter of an order removes exactly those that no other filter catches.
        alone = {name: int(every[_REMOVED, letters[:, -1] == name, -1][0]) for name in filters}
        flat = letters.ravel()
        return pd.DataFrame({
            "part": rows["part"].iloc[0], "filter_order": np.repeat(orders, steps), "step": np.tile(np.arange(1, steps + 1), len(orders)),
            "kept": every[_KEPT].ravel(), "removed": every[_REMOVED].ravel(), "redundant": every[_REDUNDANT].ravel(),
            "unique_fails": [alone[name] for name in flat], "good_lost": good[_REMOVED].ravel(),
            "toxic_lost": toxic[_REMOVED].ravel(), "shapley": [int(removed[name].sum()) for name in flat]})

    return failures.groupBy("part").applyInPandas(
        audit, "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
               "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def filter_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of the five filters for each language of ``docs``; an empty table gives no rows."""
    return audit_filters(failure_counts(docs, labels))
