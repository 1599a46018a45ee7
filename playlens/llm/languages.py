"""Language of texts and of spans in them: scripts narrow the candidates, Viterbi labels the words.

The model holds, per language, log probabilities of letter trigrams (hashed
to a fixed number of features) and how often each script occurs. Every word
gets a score per candidate language, and the best path over the words pays a
penalty for each switch, so single odd words don't break a span.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.common import map_texts

FEATURES = 1 << 15
SWITCH_PENALTY = 20.0
LEAST_SCRIPT_SHARE = 0.01
LEAST_SCORE = 0.2
UNKNOWN = "und"
#: First code points of script ranges: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic scripts, Thai and
#: its neighbours, Georgian, Hangul letters, other scripts, kana, Han, Hangul syllables, other scripts.
SCRIPT_STARTS = (0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x10A0, 0x1100, 0x1200, 0x3040, 0x3400, 0xAC00, 0xD7B0)


@functools.cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point whether it is a letter, and its lower-case form where that is one character."""
    chars = [chr(code) for code in range(0x110000)]
    lower = np.arange(0x110000, dtype=np.uint32)
    for code in range(0x1E944):
        if len(form := chars[code].lower()) == 1:
            lower[code] = ord(form)
    return np.fromiter(map(str.isalpha, chars), bool, len(chars)), lower


def _features(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the letters, their trigram features, where each word starts among them, and the words' scripts."""
    is_letter, lower = _letters()
    codes = np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)
    flags = np.zeros(len(codes) + 2, bool)
    flags[1:-1] = is_letter[codes]
    signs = np.zeros(len(codes) + 2, np.uint32)
    signs[1:-1] = lower[codes]
    signs[~flags] = 32
    at = np.flatnonzero(flags)
    mixed = (signs[at - 1] * np.uint32(0x9E3779B1) ^ signs[at] * np.uint32(0x85EBCA6B)) * np.uint32(5) \
        ^ signs[at + 1] * np.uint32(0xC2B2AE35)
    features = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(17)
    words = np.flatnonzero(~flags[at - 1])
    scripts = np.searchsorted(SCRIPT_STARTS, signs[at[words]], side="right") - 1
    return at - 1, features, words, scripts


@dataclass
class LanguageModel:
    """Trigram log probabilities (feature by language) and the candidate languages of each script."""

    languages: list[str]
    scores: np.ndarray
    candidates: np.ndarray

    def label(self, text: bytes) -> tuple[list[tuple[str, int, int]], str, float]:
        """Spans ``(lang, start, end)`` in code points, the language with the most letters, and its certainty.

        Texts without letters have no spans and language ``und``. A script
        that no learned language uses leaves all languages as candidates.
        """
        at, features, words, scripts = _features(text)
        if not len(at) or not self.languages:
            return [], UNKNOWN, 0.0
        scores = np.add.reduceat(self.scores[features], words, axis=0, dtype=np.float64)
        sizes = np.diff(np.append(words, len(at)))
        scores = np.where(self.candidates[scripts], scores, scores.min(axis=1, keepdims=True) - 10.0 * sizes[:, None])
        path = _best_path(scores, SWITCH_PENALTY)
        letters = np.bincount(path, sizes, minlength=len(self.languages))
        best = int(letters.argmax())
        total = scores.sum(axis=0) / math.sqrt(len(words))
        certainty = letters[best] / len(at) / np.exp(np.minimum(total - total[best], 0)).sum()
        starts = np.flatnonzero(np.diff(path, prepend=-1))
        ends = np.append(starts[1:], len(words))
        last = np.append(words[1:], len(at)) - 1
        spans = [(self.languages[path[a]], int(at[words[a]]), int(at[last[b - 1]]) + 1) for a, b in zip(starts, ends, strict=True)]
        return spans, self.languages[best], float(certainty)


def _best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The labels with the highest sum of scores minus ``penalty`` for each change of label (Viterbi)."""
    best = int(scores.sum(axis=0).argmax())
    gains = np.cumsum(scores - scores[:, [best]], axis=0)
    lows = np.minimum.accumulate(np.vstack([np.zeros(scores.shape[1]), gains[:-1]]), axis=0)
    if (gains - lows).max() <= penalty:  # no stretch in another language is worth one switch
        return np.full(len(scores), best)
    came, reached = np.empty(scores.shape, np.int32), scores[0]
    own = np.arange(scores.shape[1])
    for k in range(1, len(scores)):
        top = int(reached.argmax())
        stay = reached >= reached[top] - penalty
        came[k] = np.where(stay, own, top)
        reached = np.where(stay, reached, reached[top] - penalty) + scores[k]
    path = np.empty(len(scores), np.int64)
    path[-1] = reached.argmax()
    for k in range(len(scores) - 1, 0, -1):
        path[k - 1] = came[k, path[k]]
    return path


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language the trigram and script counts of one task's texts."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            at, features, words, scripts = _features(text.as_py())
            of = counts.setdefault(lang, np.zeros(FEATURES + len(SCRIPT_STARTS), np.int64))
            of[:FEATURES] += np.bincount(features, minlength=FEATURES)
            of[FEATURES:] += np.bincount(scripts, np.diff(np.append(words, len(at))), len(SCRIPT_STARTS)).astype(np.int64)
    for lang, of in counts.items():
        seen = np.flatnonzero(of)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)),
                                          pa.array(of[seen])], ["lang", "feature", "n"])


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows with ``text`` and a non-null ``lang``.

    Texts are counted where they lie; what reaches the driver is one number
    per language and feature, whatever the size of the input.
    """
    rows = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select(
        F.col("lang").cast("string"), F.col("text").cast("binary").alias("text"))
    found = rows.mapInArrow(_count_features, "lang string, feature int, n bigint").groupBy("lang", "feature").agg(
        F.sum("n").alias("n")).toArrow().to_pandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((FEATURES + len(SCRIPT_STARTS), len(languages)))
    counts[found["feature"], found["lang"].map({lang: k for k, lang in enumerate(languages)})] = found["n"]
    trigrams, scripts = counts[:FEATURES] + 0.5, counts[FEATURES:]
    used = scripts >= LEAST_SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    used[~used.any(axis=1)] = True
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32), used)


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score, spans)`` of every whole text, from the text alone.

    Null texts and texts without letters are ``und`` with score 0 and no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each():
        of = shared.value

        def label(text: bytes) -> tuple:
            spans, lang, score = of.label(text)
            return lang, score, [dict(zip(("lang", "start", "end"), span, strict=True)) for span in spans]

        return label

    return map_texts(docs, "lang_pred string, score double, spans array<struct<lang:string,start:bigint,end:bigint>>", each)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the ids, kept from learning."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def language_report(docs: DataFrame) -> DataFrame:
    """Learn from four fifths of the labelled documents and label all of them."""
    model = learn_languages(docs.filter(~F.coalesce(held_out(F.col("doc_id")), F.lit(False))))
    return label_languages(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def drop_unclear_languages(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` without the texts that have no clear language, all columns kept.

    Rejected are null texts, texts without letters, and texts of which no
    language is sure of at least ``least_score``: a mixture or noise. Without
    any labelled text there is nothing to judge by, and all rows stay.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def is_clear(texts: pd.Series) -> pd.Series:
        found = (shared.value.label(text)[1:] for text in texts)
        return pd.Series([lang != UNKNOWN and score >= least_score for lang, score in found], dtype=bool)

    return docs.filter(is_clear(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")))
