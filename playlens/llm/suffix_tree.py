"""Language-model scores of texts from a probabilistic suffix tree.

Symbols are the bytes of the lower-cased words, joined by spaces and closed by
a line end. A context of up to ``DEPTH`` bytes becomes a state only if its
next-symbol distribution diverges from that of its own suffix by more than its
extra parameters cost. Each symbol is scored in the longest state that its
past ends with; a state's distribution is smoothed with that of the state
below it. The most frequent states travel to the texts; symbols whose past ends
with any other state travel to the stored states. Counts cover the whole
training corpus, and words are counted beside them for the unigram baseline.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.common import id_type, stored, text_bytes
from playlens.llm.repeated_words import packed_rows, unpacked
from playlens.llm.words import mix, word_hashes

DEPTH = 6
#: Weight of the distribution of the state below, for each different next symbol of a state.
SMOOTHING = 2
#: Bounds of what is broadcast: the next symbols of the most frequent states, the most frequent words, and the bits
#: that mark all other states. A next symbol takes 16 bytes.
MOST_SYMBOLS = 1 << 21
MARKS = 1 << 26
FREQUENT_WORDS = 1 << 18
END = 0  # stands for a text's end among the word hashes
_CHUNK = 1 << 20
_PAD = b"\n" * DEPTH
_MEMO_BITS = 21
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_CONTEXT = np.uint64((1 << 8 * (DEPTH + 1)) - 256)
#: Counts travel in so many blocks at most from each task, whatever the number of tasks that take them.
BUCKETS = np.uint64(1 << 12)
ROW_BUCKETS = np.uint64(1 << 8)
#: Summed counts are dealt by context into buckets of about so many keys, so their number follows the corpus.
BUCKET_KEYS = 1 << 16
#: Depths at which counts are dealt out again: contexts with equal newest symbols meet in one task.
ROUNDS = ((DEPTH, 3), (3, 1), (1, 0))
#: States of fewer symbols are always broadcast; longer ones are stored by their newest ``FAMILY`` symbols.
FAMILY = 3


def _grams(text: bytes) -> np.ndarray:
    """Every symbol after its context, packed into one number: the newest context symbol highest, the symbol itself lowest.

    Sorted like this, all contexts that share a suffix are neighbours.
    """
    symbols = bytes(7 - DEPTH) + _PAD + b" ".join(text.lower().split()) + b"\n"
    eights = np.ndarray(len(symbols) - 7, "<u8", symbols, strides=(1,))
    return eights & _CONTEXT | eights >> np.uint64(56)


def _at_depth(grams: np.ndarray, depth: int) -> np.ndarray:
    """The same symbols after only the newest ``depth`` symbols of their contexts."""
    return grams >> np.uint64(8 * (DEPTH + 1 - depth)) << np.uint64(8) | grams & np.uint64(255)


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def _merged(old: tuple[np.ndarray, np.ndarray], new: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two counts of sorted keys as one, with little memory beside them; the first one's counts are changed."""
    (keys, counts), (more, n) = old, new
    at = np.searchsorted(keys, more)
    known = keys[np.minimum(at, len(keys) - 1)] == more
    counts[at[known]] += n[known]
    at = at[~known]
    return np.insert(keys, at, more[~known]), np.insert(counts, at, n[~known])


def _dealt(gram: bool, keys: np.ndarray, counts: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket, with its keys and their counts packed; single rows for each key would cost far more."""
    order = np.argsort(buckets.astype(np.uint16), kind="stable")
    starts = np.flatnonzero(np.diff(buckets[order].astype(np.int32), prepend=-1))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(starts), gram)), pa.array(buckets[order][starts].astype(np.int64)),
         packed_rows(keys[order], starts, 8), packed_rows(counts[order], starts, 8)], ["gram", "bucket", "keys", "counts"])


def _pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts of all rows of a packed batch."""
    keys, counts = (unpacked(batch.column(batch.schema.get_field_index(c)), 8)[0] for c in ("keys", "counts"))
    return keys, counts.astype(np.int64)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's counts of packed symbols (``gram`` true) and of word hashes."""
    def emptied(gram: bool) -> None:
        if waiting[gram]:
            found = np.unique(np.concatenate(waiting[gram]), return_counts=True)
            waiting[gram].clear()
            done[gram] = _merged(done[gram], found) if gram in done else found

    waiting: dict[bool, list] = {True: [], False: []}
    done: dict[bool, tuple[np.ndarray, np.ndarray]] = {}
    held = 0
    for batch in batches:
        for value in batch.column(1):
            text = value.as_py()
            waiting[True].append(_grams(text))
            waiting[False].append(np.append(word_hashes(text.lower()), np.uint64(END)))
            held += len(text)
            if held >= _CHUNK:
                emptied(True)
                emptied(False)
                held = 0
    for gram in (True, False):
        emptied(gram)
        if gram in done:
            keys, counts = done.pop(gram)
            yield _dealt(gram, keys, counts, mix(keys) % BUCKETS)


def _total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the counts of each key, in rows of ``BUCKET_KEYS`` keys; all counts of a key are in one task."""
    parts: dict[bool, list] = {True: [], False: []}
    for batch in batches:
        grams = batch.column(0).to_numpy(zero_copy_only=False)
        for gram, found in parts.items():
            if (grams == gram).any():
                found.append(_pairs(batch.filter(pa.array(grams == gram))))
            if len(found) > 16:
                found[:] = [_summed(found)]
    for gram, found in parts.items():
        if found:
            keys, counts = _summed(found)
            yield _dealt(gram, keys, counts, np.arange(len(keys), dtype=np.uint64) // np.uint64(BUCKET_KEYS))


def _dealt_by_context(batches: Iterable[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """One task's counts, dealt by the newest symbols of their contexts."""
    parts = [_pairs(batch) for batch in batches if batch.num_rows]
    if parts:
        keys, counts = map(np.concatenate, zip(*parts, strict=True))
        yield _dealt(True, keys, counts, mix(keys >> np.uint64(8 * (DEPTH + 1 - ROUNDS[0][1]))) % np.uint64(buckets))


def _single(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, counts = _pairs(batch)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])


def count_corpus(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Occurrences over all whole texts: packed symbols by context, and ``(key, n)`` of the words.

    Every task sends one count for each of its keys, so no key is hot.
    """
    columns = "gram boolean, bucket bigint, keys binary, counts binary"
    found = stored(text_bytes(docs).mapInArrow(lambda batches: _count(batches), columns).repartition("bucket")
                   .mapInArrow(lambda batches: _total(batches), columns), "counts")
    words = found.filter("NOT gram").select("keys", "counts").mapInArrow(_single, "key bigint, n bigint")
    grams = found.filter("gram").select("keys", "counts")
    size = grams.agg(F.sum(F.length("keys"))).first()[0] or 0
    buckets = -(-size // (8 * BUCKET_KEYS)) or 1
    dealt = grams.mapInArrow(lambda batches: _dealt_by_context(batches, buckets), columns)
    return dealt.select("bucket", "keys", "counts"), stored(words, "words")


def _places(contexts: np.ndarray, depth: int | np.ndarray) -> np.ndarray:
    """The bit that marks each context of ``depth`` symbols."""
    return mix(contexts | np.asarray(depth, np.uint64) << np.uint64(56)) % np.uint64(MARKS)


class SuffixTree:
    """States by depth: for each level the packed (context, next) pairs and the contexts, with their counts.

    ``marks`` has a bit for every state that is stored elsewhere, if there are such.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]], marks: np.ndarray | None = None):
        self.levels, self.marks = [], marks
        for pairs, counts in levels:
            order = np.argsort(pairs)
            pairs, counts = pairs[order], counts[order]
            contexts, at = np.unique(pairs >> np.uint64(8), return_inverse=True)
            self.levels.append((pairs, counts, contexts, np.bincount(at, counts, len(contexts)),
                                np.bincount(at, minlength=len(contexts))))

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Probability of each packed symbol after its context."""
        found = np.full(len(grams), 1 / 256)
        for depth, (pairs, counts, contexts, totals, kinds) in enumerate(self.levels):
            if not len(pairs):
                continue
            pair = _at_depth(grams, depth)
            at = np.minimum(np.searchsorted(contexts, pair >> np.uint64(8)), len(contexts) - 1)
            state = np.flatnonzero(contexts[at] == pair >> np.uint64(8))
            at, pair = at[state], pair[state]
            own = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
            seen = np.where(pairs[own] == pair, counts[own], 0)
            weight = SMOOTHING * kinds[at]
            found[state] = (seen + weight * found[state]) / (totals[at] + weight)
        return found

    def elsewhere(self, grams: np.ndarray) -> np.ndarray:
        """Whether a state stored elsewhere may end the past of each packed symbol; never false where one does."""
        found = np.zeros(len(grams), bool)
        for depth in range(FAMILY, DEPTH + 1) if self.marks is not None else ():
            at = _places(_at_depth(grams, depth) >> np.uint64(8), depth)
            found |= (self.marks[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found


class _Scorer:
    """Log probabilities of packed symbols, NaN where states stored elsewhere may count.

    Answers for frequent contexts are kept in a table of fixed size.
    """

    def __init__(self, tree: SuffixTree):
        self.tree = tree
        self.keys = np.full(1 << _MEMO_BITS, ~np.uint64(0))
        self.logs = np.zeros(1 << _MEMO_BITS)

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        return np.concatenate([self._logs(grams[at:at + _CHUNK]) for at in range(0, len(grams), _CHUNK)])

    def _logs(self, grams: np.ndarray) -> np.ndarray:
        slots = grams * _FACTOR >> np.uint64(64 - _MEMO_BITS)
        logs = self.logs[slots]
        missed = np.flatnonzero(self.keys[slots] != grams)
        if len(missed):
            new, at = np.unique(grams[missed], return_inverse=True)
            found = np.where(self.tree.elsewhere(new), np.nan, np.log10(self.tree.probabilities(new)))
            logs[missed] = found[at]
            slots = new * _FACTOR >> np.uint64(64 - _MEMO_BITS)
            self.keys[slots], self.logs[slots] = new, found  # of two new keys for one slot, the later stays
        return logs


def _states(batches: Iterable[pa.RecordBatch], deepest: int, last: int) -> Iterator[pa.RecordBatch]:
    """The contexts of ``deepest`` down to ``last + 1`` symbols that stay, and all of ``last`` symbols, without ``n``."""
    parts = [_pairs(batch) for batch in batches if batch.num_rows]
    if not parts:
        return
    keys, counts = _summed(parts)
    pairs = keys.view(np.int64)
    for depth in range(deepest, last - 1, -1):
        logs, starts = _own_logs(pairs, counts)
        kinds = np.diff(np.append(starts, len(pairs)))
        if depth > last:
            shorter, at = np.unique(pairs >> 16 << 8 | pairs & 255, return_inverse=True)
            sums = np.bincount(at, counts).astype(np.int64)
            gains = np.add.reduceat(counts * (logs - _own_logs(shorter, sums)[0][at]), starts)
            kept = gains > kinds
        else:
            kept = np.full(len(starts), True)
        if kept.any():
            rows, first = np.repeat(kept, kinds), np.cumsum(kinds[kept]) - kinds[kept]
            seen = pa.array(np.add.reduceat(counts, starts)[kept]) if depth > last else pa.nulls(len(first), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(first), depth, np.int32)), pa.array(pairs[starts[kept]] >> 8), seen,
                 packed_rows(pairs[rows], first, 8), packed_rows(counts[rows], first, 8)],
                ["depth", "context", "n", "keys", "counts"])
        if depth > last:
            pairs, counts = shorter, sums


def _own_logs(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each pair's symbol in its context, and where each context starts; pairs are sorted."""
    starts = np.flatnonzero(np.diff(pairs >> 8, prepend=-1))
    totals = np.repeat(np.add.reduceat(counts, starts), np.diff(np.append(starts, len(pairs))))
    return np.log(counts / totals), starts


def _most_frequent(rows: DataFrame, most: int, size: Column) -> tuple[DataFrame, DataFrame | None]:
    """The rows with the largest ``n``, up to ``most`` in total ``size``, and the others, if any; values within one percent stay together."""
    step = F.floor(F.log("n") * 100)
    for last, n in rows.groupBy(step.alias("step")).agg(F.sum(size)).orderBy(F.desc("step")).collect():
        most -= n
        if most < 0:
            return rows.filter(step > last), rows.filter(step <= last)
    return rows, None


def _marked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The marks of states, as bits of 64-bit words."""
    for batch in batches:
        at = _places(batch.column(1).to_numpy().view(np.uint64), batch.column(0).to_numpy())
        bits = np.uint64(1) << (at & np.uint64(63))
        yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array(bits.view(np.int64))], ["word", "bits"])


def grow_tree(grams: DataFrame) -> tuple[SuffixTree, DataFrame | None]:
    """Build the tree from the counts of packed symbols: the part to broadcast, and all long states if that lacks some.

    A context stays if the log-likelihood that its own distribution gains over
    its suffix's exceeds its number of next symbols. Of the contexts of at
    least ``FAMILY`` symbols, the most frequent are broadcast, up to
    ``MOST_SYMBOLS`` next symbols, and the others are marked. A context and all its extensions are judged in
    one task, so counts move once for each of the ``ROUNDS``, and after the
    first only those of short contexts.
    """
    found = None
    for deepest, last in ROUNDS:
        states = stored(grams.repartition("bucket").select("keys", "counts").mapInArrow(
            lambda batches, ends=(deepest, last): _states(batches, *ends),
            "depth int, context bigint, n bigint, keys binary, counts binary"), f"states{deepest}")
        rest = states.filter("n IS NULL")
        grams = rest.select(F.shiftright("context", 8 * (last - dict(ROUNDS).get(last, 0))).alias("bucket"), "keys", "counts")
        judged = states.filter("n IS NOT NULL")
        found = judged if found is None else found.unionByName(judged)
    long = found.filter(F.col("depth") >= FAMILY)
    frequent, others = _most_frequent(long, MOST_SYMBOLS, F.length("keys") / 8)
    marks = None
    if others is not None:
        bits = others.select("depth", "context").mapInArrow(_marked, "word bigint, bits bigint").groupBy("word").agg(
            F.bit_or("bits").alias("bits")).toArrow()
        marks = np.zeros(MARKS >> 6, np.uint64)
        marks[bits["word"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    short = found.filter(F.col("depth") < FAMILY).unionByName(rest)
    kept = frequent.unionByName(short).toArrow().combine_chunks().to_batches()
    levels = [(np.empty(0, np.uint64), np.empty(0))] * (DEPTH + 1)
    for depth in range(DEPTH + 1) if kept else ():
        keys, counts = _pairs(kept[0].filter(pc.equal(kept[0]["depth"], depth)))
        levels[depth] = keys, counts.astype(np.float64)
    return SuffixTree(levels, marks), None if others is None else long


def _family(grams: np.ndarray) -> np.ndarray:
    """The bucket of each packed symbol by the newest ``FAMILY`` symbols of its context."""
    return mix(grams >> np.uint64(8 * (DEPTH + 1 - FAMILY))) % BUCKETS


def _dealt_states(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's states by family; the depth is the highest byte of each key."""
    parts = []
    for batch in batches:
        (pairs, at), (counts, _) = (unpacked(batch.column(k), 8) for k in (1, 2))
        depths = batch.column(0).to_numpy()[at].astype(np.uint64)
        parts.append((pairs | depths << np.uint64(56), counts, _family(pairs >> np.uint64(8) << np.uint64(8) * (DEPTH + 1 - depths))))
    if parts:
        yield _dealt(False, *map(np.concatenate, zip(*parts, strict=True)))


def _dealt_symbols(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's symbols that need stored states, by family, each with the row of its text."""
    parts, held = [], 0
    for batch in batches:
        grams, at = unpacked(batch.column(1), DEPTH + 1)
        parts.append((grams, batch.column(0).to_numpy()[at], _family(grams)))
        held += len(grams)
        if held >= _CHUNK:
            yield _dealt(True, *map(np.concatenate, zip(*parts, strict=True)))
            parts, held = [], 0
    if held:
        yield _dealt(True, *map(np.concatenate, zip(*parts, strict=True)))


def _scored_by_family(batches: Iterable[pa.RecordBatch], tree: SuffixTree) -> Iterator[pa.RecordBatch]:
    """For the texts of one task's symbols the sums of their log probabilities; rows come by bucket, one of which is held at a time."""
    below = [level[:2] for level in tree.levels[:FAMILY]]
    parts: dict[bool, list] = {True: [], False: []}
    sums: list[tuple[np.ndarray, np.ndarray]] = []
    last = None

    def finish() -> None:
        if parts[True]:
            keys, counts = map(np.concatenate, zip(*parts[False], strict=True)) if parts[False] else (np.empty(0, np.uint64), np.empty(0))
            levels = list(below)
            for depth in range(FAMILY, DEPTH + 1):
                own = keys >> np.uint64(56) == depth
                levels.append((keys[own] & np.uint64((1 << 56) - 1), counts[own].astype(np.float64)))
            grams, rows = map(np.concatenate, zip(*parts[True], strict=True))
            new, at = np.unique(grams, return_inverse=True)
            sums.append(_by_row(rows.view(np.uint64), np.log10(SuffixTree(levels).probabilities(new))[at]))
            if len(sums) > 16:
                sums[:] = [_by_row(*map(np.concatenate, zip(*sums, strict=True)))]
        parts[True].clear()
        parts[False].clear()

    for batch in batches:
        buckets = batch.column(1).to_numpy()
        symbols = batch.column(0).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero((np.diff(buckets, prepend=-1) != 0) | (np.diff(symbols.astype(np.int8), prepend=-1) != 0))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(buckets)]):
            if buckets[start] != last:
                finish()
                last = buckets[start]
            parts[bool(symbols[start])].append(_pairs(batch.slice(start, end - start)))
    finish()
    if sums:
        rows, logs = _by_row(*map(np.concatenate, zip(*sums, strict=True)))
        yield _dealt(True, rows, logs.view(np.uint64), mix(rows) % ROW_BUCKETS)


def _by_row(rows: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum of ``logs`` for each text."""
    found, at = np.unique(rows, return_inverse=True)
    return found, np.bincount(at, logs)


def _added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(row, far)``: the sum for each text over all families."""
    parts = [_pairs(batch) for batch in batches if batch.num_rows]
    if parts:
        rows, logs = map(np.concatenate, zip(*parts, strict=True))
        rows, at = np.unique(rows, return_inverse=True)
        yield pa.RecordBatch.from_arrays([pa.array(rows.view(np.int64)), pa.array(np.bincount(at, logs.view(np.float64)))], ["row", "far"])


def _score_by_states(symbols: DataFrame, states: DataFrame, tree: Broadcast) -> DataFrame:
    """``(row, far)`` from ``(row, far)``: for each text the log probability of its symbols that need stored states."""
    columns = "gram boolean, bucket bigint, keys binary, counts binary"
    dealt = states.select("depth", "keys", "counts").mapInArrow(_dealt_states, columns).unionByName(
        symbols.mapInArrow(_dealt_symbols, columns))
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(lambda batches: _scored_by_family(batches, tree.value[0]), columns).repartition(
        "bucket").mapInArrow(_added, "row bigint, far double")


def _portions(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in order, about ``_CHUNK`` bytes at a time, with the position of the first; a longer text comes alone."""
    first, held, size = 0, [], 0
    for at, value in enumerate(texts):
        text = value.as_py()
        if held and size + len(text) > _CHUNK:
            yield first, held
            first, held, size = at, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield first, held


def _score(batches: Iterable[pa.RecordBatch], tree: SuffixTree, hashes: np.ndarray, logs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per text: tokens, the tree's score without the symbols that need stored states, and these symbols.

    For the baseline the sums over frequent words and the hashes of the others.
    """
    score = _Scorer(tree)
    hashes, logs, frequent = np.append(hashes, np.uint64(END)), np.append(logs, 0.0), len(hashes)
    for batch in batches:
        for first, texts in _portions(batch.column(1)):
            grams = [_grams(text) for text in texts]
            words = [np.append(word_hashes(text.lower()), np.uint64(END)) for text in texts]
            sizes = np.array([len(w) for w in words])
            starts, every = np.cumsum(sizes) - sizes, np.concatenate(words)
            at = np.searchsorted(hashes[:frequent], every)
            hit = (at < frequent) & (hashes[at] == every)
            known = np.add.reduceat(hit.astype(np.int64), starts)
            symbols, first_symbols = np.concatenate(grams), np.cumsum([0, *map(len, grams[:-1])])
            scores = score(symbols)
            far = np.isnan(scores)
            n_far = np.add.reduceat(far.astype(np.int64), first_symbols)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, len(texts)), pa.array(sizes),
                pa.array(np.add.reduceat(np.where(far, 0.0, scores), first_symbols)),
                packed_rows(symbols[far], np.cumsum(n_far) - n_far, DEPTH + 1),
                pa.array(np.add.reduceat(np.where(hit, logs[at], 0.0), starts)), pa.array(known),
                pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes - known)).astype(np.int32), every[~hit].view(np.int64)),
            ], ["doc_id", "n_tokens", "score", "far", "frequent", "n_frequent", "rare"])


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for every whole text of ``docs``.

    ``score`` is the tree's log10 probability of the text, ``base_score`` that
    of its tokens under smoothed unigram counts. Tokens are the words after
    lower-casing A-Z, and one end for each text, null and empty ones included.
    Counts of frequent words and states travel to the texts; rare words and
    symbols after rare contexts travel to their counts. Repeated rows are scored each for itself.
    """
    spark = docs.sparkSession
    grams, words = count_corpus(training)
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("key")).first()
    below = total + 0.5 * (kinds + 1)
    top = _most_frequent(words, FREQUENT_WORDS, F.lit(1))[0].toArrow()
    hashes = top["key"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    tree, states = grow_tree(grams)
    shared = spark.sparkContext.broadcast((tree, hashes[order],
                                           np.log10((top["n"].to_numpy()[order] + 0.5) / below)))
    columns = f"doc_id {id_type(docs)}, n_tokens bigint, score double, far binary, frequent double, n_frequent bigint, rare array<bigint>"
    scored = stored(text_bytes(docs).mapInArrow(lambda batches: _score(batches, *shared.value), columns).withColumn(
        "row", F.monotonically_increasing_id()), "scored")
    share = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / below)
    rare = scored.select("row", F.explode("rare").alias("key")).join(words, "key", "left").groupBy("row").agg(
        F.sum(share).alias("others"), F.count("n").alias("n_others"))
    found = scored.drop("rare", "far").join(rare, "row", "left")
    if states is not None:
        far = _score_by_states(scored.select("row", "far").filter("length(far) > 0"), states, shared)
        found = found.join(far, "row", "left").withColumn("score", F.col("score") + F.coalesce("far", F.lit(0.0)))
    return found.select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_others", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("frequent") + F.coalesce("others", F.lit(0.0))).alias("base_score"), "score")


def score_report(docs: DataFrame) -> DataFrame:
    """Score all documents with a model learned from four fifths of them; the others are marked as held out."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    found = score_texts(docs, docs.filter(~held))
    return found.select("doc_id", held.alias("held_out"), *found.columns[1:])
