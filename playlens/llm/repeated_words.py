"""Long runs of words that repeat earlier text, found in a partitioned De Bruijn graph.

Every window of 20 words is an edge of the graph. Edges are dealt out by the
smallest hash of the 8-word runs in them, so equal edges meet in one task, and
neighbouring edges with one smallest run travel together as a path. Each task
keeps the coordinates of an edge's first source and marks every later one.
Marked edges that follow each other compact into spans, which are joined with
their documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.common import id_type
from playlens.llm.words import mix, run_hashes, word_bounds, word_hashes

WINDOW = 20
ANCHOR_WORDS = 8
EDGE_BYTES = 6
#: Very common runs are dealt out by whole edges. They are looked for in about so many documents.
SAMPLED_DOCUMENTS = 20_000
COMMON_SHARE = 0.002
MOST_COMMON = 1_000
#: Rows without an id get numbers from here on; ids are whole numbers below.
FIRST_OF_NULLS = 1 << 62


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``(doc, tag, text)``: null ids come last, by a hash of the text; ``tag`` tells apart different texts with one id."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    last = F.xxhash64(text).bitwiseAND(F.lit(FIRST_OF_NULLS - 1)).bitwiseOR(F.lit(FIRST_OF_NULLS))
    return docs.select(F.coalesce(F.col("doc_id").cast("bigint"), last).alias("doc"),
                       F.shiftright(F.xxhash64(text), 32).cast("int").alias("tag"), text.cast("binary").alias("text"), "doc_id")


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    span, out = 1, values
    while 2 * span <= width:
        out, span = np.minimum(out[:-span], out[span:]), 2 * span
    return np.minimum(out[:len(values) - width + 1], out[width - span:]) if span < width else out


def packed_rows(values: np.ndarray, starts: np.ndarray, size: int) -> pa.Array:
    """A binary array whose rows are consecutive slices of ``values``, ``size`` bytes of each value."""
    data = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].tobytes()
    offsets = (np.append(starts, len(values)) * size).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _paths(text: bytes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window's edge hash and the smallest run hash in it."""
    words = word_hashes(text)
    if len(words) < window:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    width = min(ANCHOR_WORDS, window)
    return run_hashes(words, window), sliding_minimum(run_hashes(words, width), window - width + 1)


def _edges(batches: Iterable[pa.RecordBatch], window: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    names = ["anchor", "doc", "tag", "start", "edges"]
    for batch in batches:
        found = [[], [], [], [], [], []]
        total = 0
        for doc, tag, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
            edges, anchors = _paths(value.as_py(), window)
            if not len(edges):
                continue
            new = np.append(True, anchors[1:] != anchors[:-1])
            if len(common):
                spread = np.isin(anchors, common)
                anchors = np.where(spread, mix(anchors ^ edges), anchors)
                new |= spread | np.append(False, spread[:-1])
            starts = np.flatnonzero(new)
            for out, part in zip(found, (anchors[starts], np.full(len(starts), doc), np.full(len(starts), tag, np.int32),
                                         starts.astype(np.int32), starts + total, edges), strict=True):
                out.append(part)
            total += len(edges)
        if total:
            anchors, docs, tags, starts, offsets, edges = map(np.concatenate, found)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(docs, pa.int64()), pa.array(tags),
                                              pa.array(starts), packed_rows(edges, offsets, EDGE_BYTES)], names)


def unpacked(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows of a ``packed_rows`` column, and the row of each."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].reshape(-1, size)
    values = np.zeros((len(data), 8), np.uint8)
    values[:, :size] = data
    return values.view("<u8").ravel(), np.repeat(np.arange(len(column)), np.diff(offsets) // size)


def _later_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of edges that have an earlier source. Rows come by anchor, document and start.

    Only the first sources of the anchor at hand are carried to the next batch.
    """
    carried = [np.empty(0, kind) for kind in (np.uint64, np.int64, np.int64)]
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors, docs, tags, starts = (batch.column(k).to_numpy() for k in range(4))
        edges, row = unpacked(batch.column(4), EDGE_BYTES)
        place = np.arange(len(row)) - np.searchsorted(row, np.arange(len(anchors)))[row] + starts[row]
        old = len(carried[0]) if last == anchors[0] else 0
        keys = np.concatenate((carried[0][:old], mix(anchors.view(np.uint64)[row] ^ edges * np.uint64(0x9E3779B97F4A7C15))))
        of_doc, of_place = np.concatenate((carried[1][:old], docs[row])), np.concatenate((carried[2][:old], place))
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        source = first[which]
        later = ((of_doc[source] != of_doc) | (of_place[source] != of_place))[old:]
        last = anchors[-1]
        same = np.append(np.full(old, anchors[0] == last), anchors[row] == last)
        carried = [values[first[same[first]]] for values in (keys, of_doc, of_place)]
        at = np.flatnonzero(later)
        if len(at):
            new = np.append(True, (np.diff(at) != 1) | (np.diff(row[at]) != 0))
            begin, end = at[new], at[np.append(new[1:], True)]
            yield pa.RecordBatch.from_arrays([pa.array(docs[row[begin]]), pa.array(tags[row[begin]]),
                                              pa.array(place[begin].astype(np.int32)), pa.array(place[end].astype(np.int32))],
                                             ["doc", "tag", "first", "last"])


def _common_anchors(texts: DataFrame, window: int) -> np.ndarray:
    """Runs that many documents share, from a sample; at most ``MOST_COMMON``. They only steer how edges are dealt."""
    share = min(1.0, SAMPLED_DOCUMENTS / max(1, texts.count()))

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_paths(value.as_py(), window)[1]) for value in batch.column(0)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["anchor"])

    sample = texts.filter(F.pmod(F.xxhash64("doc", "tag"), F.lit(1_000_000)) < share * 1_000_000).select("text")
    rows = sample.mapInArrow(anchors, "anchor bigint").groupBy("anchor").count().filter(
        F.col("count") > COMMON_SHARE * SAMPLED_DOCUMENTS).orderBy(F.desc("count"), "anchor").limit(MOST_COMMON).toArrow()
    return np.sort(rows["anchor"].to_numpy().astype(np.int64).view(np.uint64))


def repeated_spans(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc, tag, spans)``: first and last window of every span of windows that also start earlier."""
    common = texts.sparkSession.sparkContext.broadcast(_common_anchors(texts, window))
    edges = texts.select("doc", "tag", "text").mapInArrow(
        lambda batches: _edges(batches, window, common.value),
        "anchor bigint, doc bigint, tag int, start int, edges binary")
    later = edges.repartition("anchor").sortWithinPartitions("anchor", "doc", "start").mapInArrow(
        _later_edges, "doc bigint, tag int, first int, last int")
    return later.groupBy("doc", "tag").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def _kept_words(text: bytes, spans: list | None, window: int) -> tuple[bytes, int, int]:
    """The words outside all spans, joined by spaces, the number of words, and how many are gone."""
    starts, ends = word_bounds(text)
    change = np.zeros(len(starts) + 1, np.int64)
    for span in spans or ():
        change[span["first"]] += 1
        change[span["last"] + window] -= 1
    keep = np.cumsum(change)[:-1] == 0
    kept = b" ".join([text[a:b] for a, b in zip(starts[keep].tolist(), ends[keep].tolist(), strict=True)])
    return kept, len(starts), len(starts) - int(keep.sum())


def remove_repeated_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)``: whole texts without the words that repeat earlier text.

    A word goes if a window of ``window`` consecutive words that covers it
    also starts earlier: in a document with a smaller ``doc_id``, or before it
    in the same one. All windows are judged on the input. ``text`` holds the
    other words, joined by single spaces, as binary. Null texts have no words,
    texts shorter than a window lose none. Ids are whole
    numbers; null ids count as larger than all others. Rows with the same id
    and text are one document and get equal results.
    """
    texts = keyed_texts(docs)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_kept_words(text.as_py(), spans.as_py(), window) for text, spans in zip(batch.column(1), batch.column(2), strict=True)]
            kept, n_words, n_removed = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(n_words, pa.int64()),
                                              pa.array(n_removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    # By shuffle at every size: the spans grow with the input.
    found = texts.join(repeated_spans(texts, window).hint("merge"), ["doc", "tag"], "left").select("doc_id", "text", "spans")
    return found.mapInArrow(cut, f"doc_id {id_type(docs)}, text binary, n_words bigint, n_removed bigint")


def repeated_words_report(docs: DataFrame) -> DataFrame:
    """Per document the number of words, how many repeat earlier text, and a digest of the others."""
    return remove_repeated_words(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
