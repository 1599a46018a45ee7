"""Byte strings that occur more than once, found with a sparse suffix index.

A full suffix array has an entry for every byte. This index samples suffixes:
of every 200-byte window it keeps the position of the smallest 32-byte hash,
about one position in 85, and equal windows keep the same relative position.
Entries sorted by that hash and by their surroundings bring equal strings next
to each other. Neighbours with equal surroundings are repeats as a whole; where
surroundings differ, the borders of the repeat are found from the bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.llm.common import id_type, stored
from playlens.llm.repeated_words import keyed_texts, sliding_minimum
from playlens.llm.words import mix, powers_of_base

WINDOW = 200
SAMPLE_BYTES = 32
_FACTOR = np.uint64(0xFF51AFD7ED558CCD)


def _byte_hashes(data: bytes, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on; ``length`` is a multiple of eight."""
    size = len(data) - length + 1
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    out = np.zeros(size, np.uint64)
    for at in range(0, length, 8):
        out = (out ^ eights[at:at + size]) * _FACTOR
        out ^= out >> np.uint64(32)
    return mix(out)


def _sampled(text: bytes, window: int) -> tuple[np.ndarray, ...]:
    """Index entries of a text: sampled hash, hash of the surroundings, first window, number of windows."""
    if len(text) < window:
        return tuple(np.empty(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64))
    hashes = _byte_hashes(text, SAMPLE_BYTES)
    width = window - SAMPLE_BYTES + 1
    smallest = sliding_minimum(hashes, width)
    # The sampled position changes when it leaves the window or a smaller hash enters.
    new = np.append(True, (smallest[1:] != smallest[:-1]) | (hashes[:len(smallest) - 1] == smallest[:-1]))
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(smallest)))
    powers, inverses = powers_of_base(1 << max(12, len(hashes).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(hashes * powers[:len(hashes)]))
    around = (sums[first + count - 1 + width] - sums[first]) * inverses[first]
    return smallest[first], mix(around + count.astype(np.uint64)), first, count


def _entries(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [[np.empty(0, kind)] for kind in (np.int64, np.int64, np.int64, np.int32, np.int32, np.int32)]
        for doc, tag, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
            sample, around, first, count = _sampled(value.as_py(), window)
            for out, part in zip(found, (sample.view(np.int64), around.view(np.int64), np.full(len(first), doc),
                                         np.full(len(first), tag, np.int32), first.astype(np.int32), count.astype(np.int32)), strict=True):
                out.append(part)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in found],
                                         ["sample", "around", "doc", "tag", "first", "n"])


def _contexts(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The bytes that the windows of each open entry cover."""
    for batch in batches:
        rows = [(entry["sample"], doc, tag, entry["first"], text[entry["first"]:entry["first"] + entry["n"] - 1 + window])
                for doc, tag, text, entries in zip(*(column.to_pylist() for column in batch.columns), strict=True)
                for entry in entries]
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(columns, kinds, strict=True)],
                                         ["sample", "doc", "tag", "first", "bytes"])


def _repeated_windows(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Spans of windows that occur more than once among the contexts of one sampled hash; rows come by that hash.

    One occurrence of each window of the hash at hand is carried to the next batch.
    """
    carried = [np.empty(0, kind) for kind in (np.uint64, np.int64, np.int32, np.int64)]
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        samples, docs, tags, firsts = (batch.column(k).to_numpy() for k in range(4))
        texts = batch.column(4).to_pylist()
        counts = np.array([len(text) - window + 1 for text in texts])
        row = np.repeat(np.arange(len(texts)), counts)
        within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = within + np.repeat(np.cumsum([0, *map(len, texts[:-1])]), counts)
        keys = mix(_byte_hashes(b"".join(texts), window)[at] ^ samples.view(np.uint64)[row])
        old = len(carried[0]) if last == samples[0] else 0
        keys, of_doc, of_tag, place = (np.concatenate((a[:old], b)) for a, b in zip(
            carried, (keys, docs[row], tags[row], firsts[row] + within), strict=True))
        _, first, which, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        last = samples[-1]
        same = np.append(np.full(old, samples[0] == last), samples[row] == last)[first]
        carried = [values[first[same]] for values in (keys, of_doc, of_tag, place)]
        found = np.flatnonzero(times[which] > 1)
        if len(found):
            entry = np.append(np.arange(-old, 0), row)[found]
            new = np.append(True, (np.diff(found) != 1) | (np.diff(entry) != 0))
            begin, end = found[new], found[np.append(new[1:], True)]
            yield pa.RecordBatch.from_arrays([pa.array(of_doc[begin]), pa.array(of_tag[begin]), pa.array(place[begin].astype(np.int32)),
                                              pa.array((place[end] - place[begin] + 1).astype(np.int32))], ["doc", "tag", "first", "n"])


def repeated_spans(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc, tag, spans)``: every span of windows that also start elsewhere, as first window and number of windows."""
    entries = texts.select("doc", "tag", "text").mapInArrow(
        lambda batches: _entries(batches, window), "sample bigint, around bigint, doc bigint, tag int, first int, n int")
    order = Window.partitionBy("sample").orderBy("around")
    beside = [F.lag("around").over(order), F.lead("around").over(order)]
    own = F.col("around")
    judged = stored(entries.withColumns({"before": beside[0], "after": beside[1]}).filter(
        "before IS NOT NULL OR after IS NOT NULL").select(
        "sample", "doc", "tag", "first", "n",
        (F.coalesce(F.col("before") == own, F.lit(False)) | F.coalesce(F.col("after") == own, F.lit(False))).alias("whole"),
        (F.coalesce(F.col("before") != own, F.lit(False)) | F.coalesce(F.col("after") != own, F.lit(False))).alias("borders")),
        "judged")
    open_ = judged.filter("borders").groupBy("doc", "tag").agg(
        F.collect_list(F.struct("sample", "first", "n")).alias("entries"))
    contexts = texts.select("doc", "tag", "text").join(open_.hint("merge"), ["doc", "tag"]).mapInArrow(
        lambda batches: _contexts(batches, window), "sample bigint, doc bigint, tag int, first int, bytes binary")
    partly = contexts.repartition("sample").sortWithinPartitions("sample").mapInArrow(
        lambda batches: _repeated_windows(batches, window), "doc bigint, tag int, first int, n int")
    return judged.filter("whole").select("doc", "tag", "first", "n").unionByName(partly).groupBy("doc", "tag").agg(
        F.collect_list(F.struct("first", "n")).alias("spans"))


def _without(text: bytes, spans: list | None, window: int) -> tuple[bytes, int, int, int]:
    """The bytes outside all spans, the number of bytes, how many are gone, and in how many runs."""
    change = np.zeros(len(text) + 1, np.int64)
    for span in spans or ():
        change[span["first"]] += 1
        change[span["first"] + span["n"] - 1 + window] -= 1
    keep = np.cumsum(change)[:-1] == 0
    kept = np.frombuffer(text, np.uint8)[keep].tobytes()
    runs = np.count_nonzero(~keep[1:] & keep[:-1]) + int(len(keep) > 0 and not keep[0])
    return kept, len(text), len(text) - len(kept), runs


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, text, n_bytes, n_removed, n_spans)``: whole texts without the bytes that repeat anywhere.

    A byte goes if a string of ``window`` bytes that covers it also starts at
    another place, in any document, its own included; all occurrences go.
    Strings never reach over the end of a document and are judged on the
    input. ``text`` holds the other bytes. Null texts are empty. Null ids are
    documents of their own; rows with one id and text are one document.
    """
    texts = keyed_texts(docs)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_without(text.as_py(), spans.as_py(), window) for text, spans in zip(batch.column(1), batch.column(2), strict=True)]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(v, k) for v, k in zip(columns, kinds, strict=True))],
                                             ["doc_id", "text", "n_bytes", "n_removed", "n_spans"])

    found = texts.join(repeated_spans(texts, window).hint("merge"), ["doc", "tag"], "left").select("doc_id", "text", "spans")
    return found.mapInArrow(cut, f"doc_id {id_type(docs)}, text binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def repeated_bytes_report(docs: DataFrame) -> DataFrame:
    """Per document the number of bytes, how many repeat elsewhere and in how many runs, and a digest of the others."""
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
