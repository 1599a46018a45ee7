"""Every text operator against a plain version, an exact round trip or held-out accuracy."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from playlens.llm import (byte_pairs, exact_copies, fuse_filters, languages, mixing, private_data, repeated_bytes,
                          repeated_words, simhash, sketches, suffix_tree)

from .conftest import PASSAGE

REPORTS = [simhash.near_copy_report, repeated_words.repeated_words_report, exact_copies.copy_report,
           repeated_bytes.repeated_bytes_report, private_data.private_data_report, suffix_tree.score_report,
           languages.language_report, byte_pairs.token_digests, sketches.edit_report]


def by_id(df):
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_empty_and_awkward_tables(report, no_docs, awkward_docs):
    assert report(no_docs).count() == 0
    assert report(awkward_docs).count() == 6


def test_exact_copies(odd_rows, odd_docs):
    groups = defaultdict(list)
    for i, text in odd_rows:
        groups[(text or "").encode().lower()].append(i)
    want = {i: (max(ids), len(ids), i == max(ids), sha(key)) for key, ids in groups.items() for i in ids}
    assert by_id(exact_copies.copy_report(odd_docs)) == want
    kept = exact_copies.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in groups.values())


def test_repeated_rows_stay_once(awkward_docs):
    kept = [(r.doc_id, r.text) for r in exact_copies.drop_copies(awkward_docs).collect()]
    assert sorted(kept, key=str) == [(1, PASSAGE), (2, "another text"), (2, "one text"), (3, None)]


@pytest.mark.parametrize("keep", [languages.drop_unclear_languages, exact_copies.drop_copies, simhash.drop_near_copies,
                                  lambda docs: mixing.mix_documents(docs, share=1.0)],
                         ids=["languages", "exact copies", "near copies", "mixture"])
def test_different_texts_stay_whatever_their_ids(spark, keep):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40)) for _ in range(30)]
    rows = [([None, 7, k][k % 3], text, "en", "s") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").repartition(3)
    assert sorted(map(tuple, keep(docs).collect()), key=str) == sorted(rows, key=str)


def test_filters_hold_all_their_keys():
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 50, 5_000):
        keys, others = (np.unique(rng.integers(0, 1 << 64, n, np.uint64)) for n in (size, 20_000))
        found = fuse_filters.build_filter(keys)
        assert fuse_filters.may_hold(keys, *found).all()
        assert fuse_filters.may_hold(others, *found).mean() < 0.002


@pytest.mark.parametrize("level", [0, 1, 2])
def test_masks_cover_every_small_difference(level):
    masks = [m & (1 << 64) - 1 for m in simhash.covering_masks(3, level)]
    rng = random.Random(level)
    for _ in range(5_000):
        changed = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not changed & mask for mask in masks)


def test_near_copies(odd_rows, odd_docs):
    import xxhash

    def fingerprint(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = {i: fingerprint(text) for i, text in odd_rows}
    label = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            label[a] = min(label[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 3)
    assert by_id(simhash.near_copy_report(odd_docs)) == {i: (f"{marks[i]:016x}", label[i]) for i in marks}


def test_large_buckets_are_dealt_out_again(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 8)
    values = [1 << k for k in range(60)] + [0, -1]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "bits bigint")).collect()
    joined = {0}
    while more := {b for link in links for a, b in (link, link[::-1]) if a in joined} - joined:
        joined |= more
    assert joined == set(values) - {-1}


def test_repeated_words(odd_rows, odd_docs):
    seen, want = set(), {}
    for i, text in sorted(odd_rows):
        words = (text or "").encode().split()
        keep = [True] * len(words)
        for at in range(len(words) - 19):
            if (run := tuple(words[at:at + 20])) in seen:
                keep[at:at + 20] = [False] * 20
            seen.add(run)
        want[i] = (len(words), keep.count(False), sha(b" ".join(w for w, k in zip(words, keep, strict=True) if k)))
    assert sum(w[1] for w in want.values()) > 100
    assert by_id(repeated_words.repeated_words_report(odd_docs)) == want


def test_common_runs_are_dealt_by_edge(monkeypatch, odd_docs):
    want = by_id(repeated_words.repeated_words_report(odd_docs))
    monkeypatch.setattr(repeated_words, "COMMON_SHARE", 0.00005)
    assert by_id(repeated_words.repeated_words_report(odd_docs)) == want


def test_repeated_bytes(odd_rows, odd_docs):
    texts = {i: (text or "").encode() for i, text in odd_rows}
    times = Counter(text[at:at + 200] for text in texts.values() for at in range(len(text) - 199))
    want = {}
    for i, text in texts.items():
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 199):
            if times[text[at:at + 200]] > 1:
                gone[at:at + 200] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want[i] = (len(text), int(gone.sum()), runs, sha(bytes(np.frombuffer(text, np.uint8)[~gone])))
    assert sum(w[2] for w in want.values()) > 5
    assert by_id(repeated_bytes.repeated_bytes_report(odd_docs)) == want


def test_private_data_equals_the_patterns():
    """The texts are random signs, not real data."""
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        luhn = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(map(int, digits[::-1]))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
                "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    rng = random.Random(3)
    for k in range(9_000):
        text = "".join(rng.choices(["@@.+-0123456789 ()ab_é", "0123456789 -", "012.."][k % 3], k=rng.randrange(1, 50)))
        want = {(kind, *m.span()) for kind, p in patterns.items() for m in re.finditer(p, text) if valid(kind, m[0])}
        assert {s for s in private_data.find_spans(text) if s[0] in private_data.BASE_KINDS} == want, text


def test_private_data_from_cues():
    """Names, addresses and secrets are made up for this test."""
    text = "Write to é.x@mail.example or https://ann@host.example/a; account: AB12345678, token = \"zz99zz99\"."
    assert private_data.mask_private_data(text) == "Write to é<email> or <address> account: <account>, token = \"<account>\"."


def test_suffix_tree_scores(odd_rows, odd_docs):
    import zlib

    tokens = {i: [*(text or "").encode().lower().split(), None] for i, text in odd_rows}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in tokens}
    counts = Counter(t for i, found in tokens.items() if not held[i] for t in found)
    total, below = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    for row in suffix_tree.score_report(odd_docs).collect():
        found = tokens[row.doc_id]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held[row.doc_id], len(found), total)
        assert row.n_known == sum(t in counts for t in found)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / below) for t in found))
        assert row.score < 0


def test_suffix_tree_scores_equal_those_of_a_plain_tree(odd_rows, odd_docs):
    import zlib

    symbols = {i: b" ".join((text or "").encode().lower().split()) + b"\n" for i, text in odd_rows if len(text or "") < 5_000}
    rows = odd_docs.filter("coalesce(length(text), 0) < 5000")
    counts = defaultdict(Counter)
    for i, text in symbols.items():
        for at, symbol in enumerate(text if zlib.crc32(str(i).encode()) % 5 != 1 else b""):
            past = (b"\n" * 6 + text[:at])[-6:]
            for depth in range(7):
                counts[past[6 - depth:]][symbol] += 1

    def stays(context):
        own, below = counts[context], counts[context[1:]]
        n, m = sum(own.values()), sum(below.values())
        return not context or sum(c * math.log(c / n / (below[x] / m)) for x, c in own.items()) > len(own)

    states = {context: (found, sum(found.values())) for context, found in list(counts.items()) if stays(context)}

    def score(text):
        total = 0.0
        for at, symbol in enumerate(text):
            past, chance = (b"\n" * 6 + text[:at])[-6:], 1 / 256
            for depth in range(7):
                if past[6 - depth:] in states:
                    found, n = states[past[6 - depth:]]
                    weight = suffix_tree.SMOOTHING * len(found)
                    chance = (found[symbol] + weight * chance) / (n + weight)
            total += math.log10(chance)
        return total

    found = {r.doc_id: r.score for r in suffix_tree.score_report(rows).collect()}
    assert found == pytest.approx({i: score(text) for i, text in symbols.items()})


def test_states_beyond_the_broadcast_count_too(monkeypatch, odd_docs):
    want = {r.doc_id: r.score for r in suffix_tree.score_report(odd_docs).collect()}
    monkeypatch.setattr(suffix_tree, "MOST_SYMBOLS", 60)
    monkeypatch.setattr(suffix_tree, "BUCKET_KEYS", 500)
    assert {r.doc_id: r.score for r in suffix_tree.score_report(odd_docs).collect()} == pytest.approx(want)


def test_next_symbols_sum_to_one():
    text = b"the cat sat on the mat and the rat"
    grams, counts = np.unique(suffix_tree._grams(text), return_counts=True)
    levels = []
    for depth in range(suffix_tree.DEPTH + 1):
        keys, at = np.unique(suffix_tree._at_depth(grams, depth), return_inverse=True)
        levels.append((keys, np.bincount(at, counts)))
    after = np.array([int.from_bytes(b"eht ac") << 8 | symbol for symbol in range(256)], np.uint64)
    assert suffix_tree.SuffixTree(levels).probabilities(after).sum() == pytest.approx(1)


def test_languages_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = languages.language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out AND lang IS NOT NULL")
    found = rows.collect()
    assert len(found) > 100 and sum(r.lang == r.lang_pred for r in found) / len(found) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_texts_without_labels_stay(spark):
    docs = spark.createDataFrame([(1, "the house and the garden", None), (2, "das haus", None)], "doc_id int, text string, lang string")
    assert languages.drop_unclear_languages(docs).count() == 2


def test_spans_of_mixed_text(spark):
    english, german = "the house and the garden were there with them ", "der garten und das haus sind nicht mit ihnen "
    model = languages.learn_languages(spark.createDataFrame([(english * 5, "en"), (german * 5, "de")], "text string, lang string"))
    spans, best, score = model.label((english * 3 + german * 2).encode())
    assert [s[0] for s in spans] == ["en", "de"] and abs(spans[1][1] - 3 * len(english)) < 12 and best == "en"
    assert model.label(b"12 + 3 = ?!")[1] == languages.UNKNOWN


def test_tokens_equal_another_encoder(odd_rows, odd_docs):
    import tiktoken

    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    other = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks={t: k for k, t in enumerate(ranks)},
                              special_tokens={})
    want = {}
    for i, text in odd_rows:
        ids = other.encode_ordinary(text or "")
        want[i] = (len(ids), sha(np.array(ids, "<u4").tobytes()), sha((text or "").encode()))
    assert by_id(byte_pairs.token_digests(odd_docs)) == want


def test_shortages_go_to_siblings_first():
    supply = {("d", "en", "a"): 1000, ("d", "en", "b"): 10, ("d", "fr", "c"): 50}
    found = mixing.budgets(supply, 400, {}, epochs=2)
    assert found == {("d", "en", "a"): 280, ("d", "en", "b"): 20, ("d", "fr", "c"): 100}


def test_mixture_meets_its_budgets(odd_docs, no_docs):
    rows = mixing.mix_sources(odd_docs, share=0.5, epochs=3).collect()
    assert rows and len({(r.doc_id, r.epoch) for r in rows}) == len(rows)
    total = sum(r.n_tokens for r in mixing.mix_sources(odd_docs, share=1.0, epochs=1).collect())
    assert sum(r.n_tokens for r in rows) <= 0.5 * total + 1
    assert mixing.mix_sources(no_docs).count() == 0


def test_sketches():
    rng = random.Random(2)
    text = " ".join(f"{rng.random():.5f}" for _ in range(4_000)).encode()
    part, other = text[:6_000], bytes(rng.randrange(97, 123) for _ in range(9_000))
    a, b, c = map(sketches.sketch, (text, part, other))
    assert sketches.likeness(a, b) > 0.95 and sketches.likeness(a, c) < 0.05 and sketches.likeness(b, b) == 1
    assert (sketches.from_text(sketches.as_text(a)) == a).all()
    assert sketches.likeness(sketches.merge(b, c), c) > 0.95


def test_edits(odd_rows, odd_docs):
    rows = sorted(((i, text or "") for i, text in odd_rows), reverse=True)
    found = {r.doc_id: r for r in sketches.edit_report(odd_docs).collect()}
    for k, (i, text) in enumerate(rows):
        half, following = len(text) // 2, rows[(k + 1) % len(rows)][1]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == sha((text[:len(text) - half] + following[:half]).encode())


def test_pipeline(spark, odd_docs, scratch_dir):
    import corpus_pipeline

    docs = odd_docs.select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    rows = corpus_pipeline.run(spark, scratch_dir).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert 0 < len(rows) < len(texts) and all(texts[r.doc_id] == r.text for r in rows)


def test_a_task_needs_one_python_worker_at_a_time(spark, odd_docs, monkeypatch):
    import corpus_pipeline

    def python_steps(df):
        return re.findall("MapInArrow|ArrowEvalPython", df._jdf.queryExecution().executedPlan().toString())

    found, stored = [], mixing.stored
    monkeypatch.setattr(mixing, "stored", lambda df, name: found.append(python_steps(df)) or stored(df, name))
    mixing.mix_sources(odd_docs)
    found.append(python_steps(corpus_pipeline.encode_tokens(spark, odd_docs, "")))
    assert [len(steps) for steps in found] == [1, 1]


@pytest.mark.parametrize("ids", [lambda k: None, lambda k: 7, lambda k: [None, 7, k][k % 3]], ids=["null", "repeated", "mixed"])
def test_repeated_text_of_rows_without_ids_of_their_own(spark, ids):
    rng = random.Random(9)
    passage = " ".join(f"p{k}" for k in range(60))
    texts = [" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(rng.randrange(5, 60))) for _ in range(3_000)]
    texts = [f"{text} {passage}" if k % 100 == 0 else text for k, text in enumerate(texts)]
    docs = spark.createDataFrame([(ids(k), text) for k, text in enumerate(texts)], "doc_id bigint, text string").repartition(4)
    words = Counter((r.n_words, r.n_removed) for r in repeated_words.repeated_words_report(docs).collect())
    # The first of the 30 documents with the passage keeps it, the others lose its 60 words; nothing else repeats.
    assert sorted(Counter(gone for (_, gone), n in words.items() for _ in range(n)).items()) == [(0, 2_971), (60, 29)]
    assert sum(words.values()) == 3_000 and Counter({len(t.split()): 1 for t in texts}).keys() == {n for n, _ in words}
    found = repeated_bytes.repeated_bytes_report(docs).collect()
    assert sorted(r.n_bytes for r in found) == sorted(map(len, texts))
    gone = [r.n_removed for r in found if r.n_removed]
    # The blank before the passage repeats too, and by chance up to a few digits before it.
    assert len(gone) == 30 and all(1 <= n - len(passage) <= 5 for n in gone)


def test_private_data_in_dense_text():
    """Names, addresses and secrets are made up for this test."""
    part = "token: a1@mail.example https://ann@host.example/a account: AB12345678 "
    once, many = private_data.find_spans(part), private_data.find_spans(part * 20_000)
    size = len(part)
    assert many == [(kind, start + size * k, end + size * k) for k in range(20_000) for kind, start, end in once]
