"""Document fingerprints: threshold-scaled sketches of byte shingles.

A sketch keeps every shingle hash below a fixed fraction of the range, so two
sketches can be merged and compared however unequal their documents are: the
share of the smaller sketch that the larger one holds estimates containment.
So that short texts keep something to compare, the smallest few hashes stay
too; a comparison then uses only the range that both sketches cover. Shingles
are runs of bytes, which also serve texts without spaces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.common import id_type, map_texts, text_bytes
from playlens.llm.words import mix

SHINGLE_BYTES = 16
KEPT_SHARE = 16  # one hash in so many is below the threshold
LEAST_KEPT = 32
_BITS = 40
_FACTOR = np.uint64(0x9FB21C651E98DF25)


def _shingle_hashes(text: bytes) -> np.ndarray:
    """40-bit hashes of all runs of sixteen bytes; a shorter text is one run."""
    if not text:
        return np.empty(0, np.uint64)
    text = text.ljust(SHINGLE_BYTES, b"\0")
    eights = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))  # the eight bytes from each position on
    return mix(eights[:-8] * _FACTOR + mix(eights[8:])) >> np.uint64(64 - _BITS)


def sketch(text: bytes) -> np.ndarray:
    """Sorted distinct shingle hashes that the sketch keeps; none for an empty text."""
    hashes = _shingle_hashes(text)
    found = np.unique(hashes[hashes < _threshold()])
    return found if len(found) >= LEAST_KEPT else np.unique(hashes)[:LEAST_KEPT]


def _threshold() -> np.uint64:
    return np.uint64((1 << _BITS) // KEPT_SHARE)


def as_text(found: np.ndarray) -> str:
    """Ten hexadecimal digits for each kept hash, ascending."""
    return found.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    """The hashes of a fingerprint made by ``as_text``."""
    return np.array([int(fingerprint[at:at + 10], 16) for at in range(0, len(fingerprint), 10)], np.uint64)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of both documents' shingles together."""
    found = np.union1d(a, b)
    return found[found <= min(_reach(a), _reach(b))]


def _reach(found: np.ndarray) -> int:
    """Up to which hash a sketch is complete; a short sketch below the least size holds everything."""
    if len(found) < LEAST_KEPT:
        return (1 << _BITS) - 1
    return max(int(found[-1]), int(_threshold()) - 1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated containment of the smaller document in the larger, 0 to 1; two empty texts are alike."""
    reach = min(_reach(a), _reach(b))
    a, b = a[a <= reach], b[b <= reach]
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def fingerprint_texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint)`` of every whole text; null and empty texts have an empty fingerprint."""
    return map_texts(docs, "fingerprint string", lambda: lambda text: (as_text(sketch(text)),))


def _half_replaced(text: str, following: str) -> str:
    """The last half of ``text`` replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def edit_report(docs: DataFrame) -> DataFrame:
    """How alike each document's fingerprint is to that of an edited copy and of the next document.

    The edited copy's last half is replaced by the start of the next document
    in descending ``doc_id`` order; the first follows the last, null ids come
    last, rows with one id are ordered by text. Documents are dealt out by
    ranges of ids, and the first document of each range also goes to the end
    of the range before it, so texts move once and no task sees all of them.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / ranges for k in range(1, ranges)]
    bounds = np.unique(np.array(docs.approxQuantile("doc_id", shares, 0.25 / ranges), np.float64))
    number = _range_number(bounds)
    heads = docs.groupBy(number("doc_id").alias("part")).agg(F.max("doc_id").alias("head")).orderBy(F.desc("part")).collect()
    ends = [(row["head"], heads[k - 1]["part"]) for k, row in enumerate(heads)]  # at 0: the first follows the last
    return _dealt(text_bytes(docs), number, ends).mapInArrow(
        _compare, f"doc_id {id_type(docs)}, n_chars bigint, edited_sha256 string, fingerprint string, "
                  "edited_fingerprint string, near_edited double, near_next double")


def _range_number(bounds: np.ndarray):
    """A column function: the number of the range that an id falls in; null ids are in the lowest."""
    @F.pandas_udf("int")
    def number(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.astype("float64").fillna(-np.inf), side="right"))

    return number


def _dealt(texts: DataFrame, number, ends: list[tuple]) -> DataFrame:
    """Texts by range in descending order, each range followed by the first document of the next."""
    spark = texts.sparkSession
    extra = F.broadcast(spark.createDataFrame(ends, f"head {id_type(texts)}, part int")) if ends else None
    own = texts.select("doc_id", "text", number("doc_id").alias("part"), F.lit(False).alias("after"))
    if extra is None:
        return own
    first = texts.join(extra, F.col("doc_id").eqNullSafe(F.col("head"))).select("doc_id", "text", "part", F.lit(True).alias("after"))
    return own.unionByName(first).repartition("part").sortWithinPartitions("part", "after", F.desc("doc_id"), "text")


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the one after it in its range; rows that only follow a range give no result."""
    import hashlib

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    last = None
    for batch in batches:
        out = []
        for doc_id, text, part, after in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            found = sketch(text)
            row = (doc_id, text.decode(), part, after, found)
            if last is not None and last[2] == part and not last[3]:
                edited = _half_replaced(last[1], row[1]).encode()
                changed = sketch(edited)
                out.append((last[0], len(last[1]), hashlib.sha256(edited).hexdigest(), as_text(last[4]), as_text(changed),
                            likeness(last[4], changed), likeness(last[4], found)))
            last = row
        columns = list(zip(*out, strict=True)) or [[]] * len(names)
        kinds = [batch.schema.field(0).type, pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(columns, kinds, strict=True)], names)
