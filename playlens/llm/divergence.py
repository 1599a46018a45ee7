"""How far the sources of each language differ in the words that they use.

Two passes over the texts: the first finds the terms to keep, the second
counts them by the transducers built from them. A transducer gives each term
its lexicographic ordinal, which stands for the term until the last step.
"""

from __future__ import annotations

import pickle
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.llm import transducer
from playlens.llm.common import stored, text_bytes

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SHARD_TERMS = 1 << 15
BLOCK_TERMS = 1 << 14
BROADCAST_BYTES = 16 << 20
_HELD_TERMS = 1 << 19
#: Letters A-Z become lower case, every other ASCII byte that is no letter becomes a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_SHARES = 1_000_000_000


def _grouped_texts(docs: DataFrame) -> DataFrame:
    """``(group, text)`` with null languages, sources and texts as empty."""
    group = F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")])
    return text_bytes(docs.select(group.alias("doc_id"), "text")).select(F.col("doc_id.*"), "text")


def _tallies(batches: Iterable[pa.RecordBatch], keys: tuple[str, ...], once: bool) -> Iterator[tuple[tuple[str, ...], Counter]]:
    """Term counts by ``keys``, handed on whenever a task holds many; ``once`` counts a term once per text."""
    held = defaultdict(Counter)
    for batch in batches:
        for *key, text in zip(*(batch.column(k) for k in keys), batch.column("text")):
            terms = text.as_py().translate(_FOLD).split()
            held[tuple(value.as_py() for value in key)].update(set(terms) if once else terms)
            if sum(map(len, held.values())) > _HELD_TERMS:
                yield from held.items()
                held.clear()
    yield from held.items()


def kept_terms(texts: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``(lang, term)``: terms that at least ``least`` texts of a language hold."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (lang,), found in _tallies(batches, ("lang",), once=True):
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                ["lang", "term", "n"])

    return texts.select("lang", "text").mapInArrow(count, "lang string, term binary, n bigint").groupBy("lang", "term").agg(
        F.sum("n").alias("n")).filter(F.col("n") >= least).select("lang", "term")


def vocabulary(terms: DataFrame) -> DataFrame:
    """``(lang, first, start, terms, machine)``: a transducer for each range of a language's sorted terms.

    ``start`` is the ordinal of a range's first term among all of its language.
    """
    def machines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made(lang: str, run: list[bytes]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [{"lang": lang, "first": run[0], "terms": run, "machine": pickle.dumps(transducer.build(run))}], schema)

        schema = pa.schema([("lang", pa.string()), ("first", pa.binary()), ("terms", pa.list_(pa.binary())), ("machine", pa.binary())])
        at, run = None, []
        for batch in batches:
            for lang, term in zip(batch.column("lang").to_pylist(), batch.column("term").to_pylist()):
                if run and (lang != at or len(run) == SHARD_TERMS):
                    yield made(at, run)
                    run = []
                at = lang
                run.append(term)
        if run:
            yield made(at, run)

    ranges = terms.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(
        machines, "lang string, first binary, terms array<binary>, machine binary")
    before = Window.partitionBy("lang").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    return stored(ranges, "ranges").withColumn("start", F.coalesce(F.sum(F.size("terms")).over(before), F.lit(0)))


def count_terms(texts: DataFrame, words: DataFrame) -> DataFrame:
    """``(lang, source, ordinal, n)``: occurrences of the terms of ``words``, by streaming the texts through its transducers.

    Tasks get at most ``BROADCAST_BYTES`` of transducers at a time (at least
    one of them); a larger vocabulary takes further passes over the texts.
    """
    def recount(machines: list):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ranges = defaultdict(list)
            for lang, first, start, machine in machines:
                ranges[lang].append((first, start, *pickle.loads(machine)))
            firsts = {lang: [r[0] for r in found] for lang, found in ranges.items()}
            for (lang, source), found in _tallies(batches, ("lang", "source"), once=False):
                ordinals, counts = [], []
                for term, n in found.items() if lang in ranges else ():
                    at = bisect_right(firsts[lang], term) - 1
                    if at >= 0:
                        _, start, root, states = ranges[lang][at]
                        place = transducer.position(root, states, term)
                        if place is not None:
                            ordinals.append(start + place)
                            counts.append(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(counts), pa.string()), pa.array([source] * len(counts), pa.string()),
                     pa.array(ordinals, pa.int64()), pa.array(counts, pa.int64())], ["lang", "source", "ordinal", "n"])

        return run

    sizes = words.select("lang", "first", F.length("machine").alias("size")).orderBy("lang", "first").collect()
    waves, held = [[]], 0
    for row in sizes:
        if waves[-1] and held + row["size"] > BROADCAST_BYTES:
            waves, held = [*waves, []], 0
        waves[-1].append((row["lang"], row["first"]))
        held += row["size"]
    counts = None
    for wave in waves:
        if not wave:
            break
        span = F.struct("lang", "first").between(*[F.struct(F.lit(lang), F.lit(bytes(first))) for lang, first in (wave[0], wave[-1])])
        machines = [tuple(row) for row in words.filter(span).select("lang", "first", "start", "machine").orderBy("lang", "first").collect()]
        found = texts.mapInArrow(recount(machines), "lang string, source string, ordinal bigint, n bigint").groupBy(
            "lang", "source", "ordinal").agg(F.sum("n").alias("n"))
        counts = found if counts is None else counts.unionByName(found)
    return counts if counts is not None else texts.sparkSession.createDataFrame([], "lang string, source string, ordinal bigint, n bigint")


def _share(n: Column | str, total: str) -> Column:
    """Smoothed share in whole billionths, in exact arithmetic."""
    exact = F.col(n) if isinstance(n, str) else n
    return F.lit(1) + F.call_function("div", (exact.cast("decimal(20,0)") + 5) * F.lit(_SHARES), F.col(total).cast("decimal(20,0)"))


def _pair_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums of absolute differences between all sources over one block of terms; place -1 holds the share at no occurrence."""
    rare, found = rows[rows["place"] < 0].sort_values("source"), rows[rows["place"] >= 0]
    names = rare["source"].to_numpy()
    shares = np.repeat(rare["share"].to_numpy(np.int64)[:, None], int(rare["width"].iloc[0]), axis=1)
    shares[np.searchsorted(names, found["source"].to_numpy()), found["place"].to_numpy()] = found["share"]
    one, other = np.triu_indices(len(names), 1)
    sums = [np.abs(shares[k + 1:] - shares[k]).sum(axis=1) for k in range(len(names))]
    return pd.DataFrame({"lang": rare["lang"].iloc[0], "source": names[one], "item": names[other], "value": np.concatenate(sums)})


def source_pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: the summed difference between every two sources of a language.

    Every block of terms is one group: a matrix of sources by terms. The
    result itself has a row for each pair, so sources are few beside terms.
    """
    none = F.lit(0).cast("bigint")
    last = F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1)) - 1
    marks = groups.withColumn("block", F.explode(F.sequence(none, last))).select(
        "lang", "source", "block", F.lit(-1).cast("bigint").alias("place"), F.col("rare").alias("share"),
        F.least(F.lit(BLOCK_TERMS), F.col("terms") - F.col("block") * BLOCK_TERMS).alias("width"))
    rows = shares.select("lang", "source", F.floor(F.col("ordinal") / BLOCK_TERMS).alias("block"),
                         (F.col("ordinal") % BLOCK_TERMS).alias("place"), "share", none.alias("width"))
    half = rows.unionByName(marks).groupBy("lang", "block").applyInPandas(
        _pair_sums, "lang string, source string, item string, value bigint")
    half = half.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    ends = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    return half.select("lang", "value", ends.alias("e")).select("lang", "e.source", "e.item", "value")


def divergence_report(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: other sources by difference, and the terms that a source overuses.

    Part ``pair`` ranks every other source of the language by the summed
    difference of their term shares, part ``term`` the ``top`` terms whose
    share in the source is above that in its language. Shares are billionths
    of the kept terms' occurrences, each counted five times more. Null texts,
    languages and sources are empty; repeated rows count as often as they
    occur; a language without kept terms has pairs with value 0.
    """
    texts = _grouped_texts(docs)
    words = stored(vocabulary(stored(kept_terms(texts, least), "terms")), "vocabulary")
    counts = stored(count_terms(texts, words), "counts")
    sizes = words.groupBy("lang").agg(F.sum(F.size("terms")).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    every = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0, ["n", "terms"])
    whole = Window.partitionBy("lang")
    total, in_lang = F.col("n") + 5 * F.col("terms"), F.sum("n").over(whole) + 5 * F.col("terms")
    groups = stored(every.withColumns({"total": total, "lang_total": in_lang}).withColumn(
        "rare", F.when(F.col("terms") > 0, _share(F.lit(0), "total")).otherwise(0)), "groups")
    shares = counts.join(groups.select("lang", "source", "total", "lang_total"), ["lang", "source"]).withColumn("share", _share("n", "total"))

    by_lang = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("in_lang"))
    more = shares.join(by_lang, ["lang", "ordinal"]).withColumn("value", F.col("share") - _share("in_lang", "lang_total")).filter("value > 0")
    first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")
    ranked = more.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= top)
    names = words.select("lang", "start", F.posexplode("terms").alias("at", "term")).select(
        "lang", (F.col("start") + F.col("at")).alias("ordinal"), F.col("term").cast("string").alias("item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    terms = ranked.join(names, ["lang", "ordinal"]).withColumn("part", F.lit("term")).select(columns)
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_pairs(shares, groups).withColumns({"part": F.lit("pair"), "rank": F.row_number().over(by_value)}).select(columns)
    return pairs.unionByName(terms)
