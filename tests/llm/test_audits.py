"""The audits of filters and of sources against plain versions."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from playlens.llm import divergence, filter_audit, transducer

WORD = re.compile("[^\x20\x09-\x0D]+")
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LABELS = "doc_id bigint, quality int, toxic int"


def plain_audit(rows, labels):
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    firsts, fails, parts = {}, {}, defaultdict(list)
    for i, text, lang in sorted(rows):
        text = text or ""
        words = WORD.findall(text)
        copy = firsts.setdefault(text, i) < i
        found = (len(words) < 100, 100 * len(set(words)) < 80 * len(words),
                 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search("[#$%&*|]", text)), copy)
        fails[i] = {name for name, fail in zip("ABCDE", found) if fail}
        parts[lang or ""].append(i)
    out = {}
    for part, ids in parts.items():
        every = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in fails[i]}
                again = sum(name in fails[i] for i in ids) - len(gone)
                left -= gone
                every[name] += len(gone)
                out[part, order, step] = [len(left), len(gone), again, sum(fails[i] == {name} for i in ids),
                                          len(gone & good), len(gone & toxic)]
        for (at, order, step), row in out.items():
            if at == part:
                row.append(every[order[step - 1]])
    return {key: tuple(row) for key, row in out.items()}


def by_step(df):
    return {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in df.collect()}


def test_filters_in_every_order(spark, odd_rows, odd_docs):
    labels = [(i, i % 2, int(i % 3 == 0)) for i, _ in odd_rows if i % 5]
    langs = {r.doc_id: r.lang for r in odd_docs.collect()}
    found = by_step(filter_audit.filter_report(odd_docs, spark.createDataFrame(labels, LABELS)))
    assert found == plain_audit([(i, t, langs[i]) for i, t in odd_rows], labels)
    assert len(found) == 3 * 600


def test_filters_on_empty_and_awkward_tables(spark, no_docs, awkward_docs):
    labels = spark.createDataFrame([(1, 0, None), (1, 1, 1), (None, 1, 1)], LABELS)
    assert filter_audit.filter_report(no_docs, labels).count() == 0
    found = by_step(filter_audit.filter_report(awkward_docs, labels))
    # All six texts are short; of three equal texts two are copies, and both rows of id 1 are good and toxic.
    assert found["en", "ABCDE", 1][:6] == (0, 6, 0, 4, 2, 2)
    assert found["en", "EABCD", 1][:3] == (4, 2, 0)


def test_fields_hold_very_large_counts(spark):
    rows = [("x", 0b00001, False, False, 2 ** 61), ("x", 0b10001, False, False, 2 ** 61)]
    found = by_step(filter_audit.audit_filters(spark.createDataFrame(rows, "part string, mask int, good boolean, toxic boolean, n bigint")))
    assert found["x", "ABCDE", 1][:4] == (0, 2 ** 62, 0, 2 ** 61)


def test_transducer_gives_positions():
    rng = random.Random(3)
    terms = sorted({"".join(rng.choices("abcé", k=rng.randrange(9))).encode() for _ in range(900)})
    start, states = transducer.build(terms)
    assert [transducer.position(start, states, term) for term in terms] == list(range(len(terms)))
    others = {"".join(rng.choices("abcé", k=rng.randrange(9))).encode() for _ in range(900)} - set(terms)
    assert {transducer.position(start, states, term) for term in others} == {None}
    assert len(states) < len({term[:k] for term in terms for k in range(len(term) + 1)})
    assert transducer.position(*transducer.build([]), b"") is None


def plain_divergence(rows, least, top):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = set()
    for lang, found in held.items():
        kept = sorted((t for t, n in found.items() if n >= least), key=str.encode)

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return [1 + 1_000_000_000 * (count[t] + 5) // total for t in kept]

        of = {source: counts[at, source] for at, source in counts if at == lang}
        p, q = {source: shares(count) for source, count in of.items()}, shares(sum(of.values(), Counter()))
        for source in of:
            pairs = sorted((-sum(abs(a - b) for a, b in zip(p[source], p[other])), other.encode()) for other in of if other != source)
            more = sorted((b - a, t.encode()) for t, a, b in zip(kept, p[source], q) if a > b and of[source][t])[:top]
            for part, ranked in (("pair", pairs), ("term", more)):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.fixture(scope="module")
def sourced(spark):
    rng = random.Random(11)
    words = ["the", "The", "été", "naïve", "x1y", "a-b", "日本", "of", "zeta", "ÀB", "q", "r", "s", "t", "u", "v"]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(40))), rng.choice(["en", None, "fr"]), rng.choice(["s1", "s2", "é", None]))
            for _ in range(120)]
    rows += [(None, "en", "none"), ("", "de", "s1"), ("only here", "de", "s2"), ("", "one", "s1")] + rows[:5]
    return rows, spark.createDataFrame(rows, "text string, lang string, source string").selectExpr(
        "*", "1L AS doc_id", "'t' AS term", "2 AS n", "3 AS ordinal").repartition(4)


@pytest.mark.parametrize("limits", [{}, {"SHARD_TERMS": 3, "BLOCK_TERMS": 4, "BROADCAST_BYTES": 1}], ids=["whole", "split"])
def test_divergence_of_sources(sourced, monkeypatch, limits):
    rows, docs = sourced
    for name, value in limits.items():
        monkeypatch.setattr(divergence, name, value)
    found = list(map(tuple, divergence.divergence_report(docs, least=9, top=4).collect()))
    assert len(found) == len(set(found))
    assert set(found) == plain_divergence(rows, 9, 4)


def test_divergence_of_empty_table(no_docs):
    assert divergence.divergence_report(no_docs).count() == 0
