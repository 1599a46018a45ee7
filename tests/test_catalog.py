"""The catalog chain against a plain-Python reading of the same feed lines."""

import ast
import datetime as dt
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from playlens.plans import catalog

MONTHS = []
_d = dt.date(2017, 1, 1)
while _d <= dt.date(2019, 10, 1):
    MONTHS.append(_d)
    _d = dt.date(_d.year + (_d.month == 12), _d.month % 12 + 1, 1)
EPOCH = {int(dt.datetime(m.year, m.month, 1, tzinfo=dt.timezone.utc).timestamp()): m for m in MONTHS}


def _detail(text):
    for load in (json.loads, ast.literal_eval):
        try:
            value = load(text)
        except Exception:
            continue
        return value if isinstance(value, dict) else None
    return None


def _used(path):
    firsts = {}
    for r in pq.read_table(path).to_pylist():
        v = r["value"]
        if not v:
            continue
        f = v.split("\t")
        if len(f) < 7 or f[1] in ("", "bundle") or f[5] == "" or f[6] == "":
            continue
        if f[6] not in firsts or r["line_no"] < firsts[f[6]][0]:
            firsts[f[6]] = (r["line_no"], f)
    return firsts


def _brute(path):
    tags, buckets = Counter(), []
    for name, (_, f) in _used(path).items():
        d = _detail(f[1])
        if d is None:
            continue
        for t in d.get("user_tags") or []:
            tags[t.replace(" ", "")] += 1
        chart = d.get("reviewsChart")
        if isinstance(chart, dict) and chart.get("rollup_type") == "month" and chart.get("start_date") is not None \
                and chart.get("end_date") is not None:
            for b in chart.get("rollups") or []:
                buckets.append((name, int(b["date"]), int(b["recommendations_up"]), int(b["recommendations_down"])))
    return tags, buckets


def _leaderboard(buckets, k=10):
    monthly = {}
    for name, t, up, down in buckets:
        if t in EPOCH:
            old = monthly.get((name, EPOCH[t]))
            monthly[(name, EPOCH[t])] = (up, down) if old is None else (max(old[0], up), max(old[1], down))
    by_game = defaultdict(dict)
    for (name, month), (up, down) in monthly.items():
        by_game[name][month] = up
    cumulative = {}
    for name, series in by_game.items():
        run, prev = 0, None
        for i, m in enumerate(MONTHS):
            if m in series:
                run = (run if prev == i - 1 else 0) + series[m]
                prev = i
                cumulative[(name, m)] = run
    board = []
    for m in MONTHS:
        ranked = sorted(((-v, n) for (n, mm), v in cumulative.items() if mm == m))[:k]
        board += [(m, i + 1, n, -v) for i, (v, n) in enumerate(ranked)]
    return board, cumulative, by_game


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_catalog_chain_matches_plain_python(spark, data_root, sf):
    base = f"{data_root}/{sf}"
    tags, buckets = _brute(f"{base}/catalog_feed.parquet")
    assert Counter({r.tag: r.number for r in catalog.tag_counts(spark, base).collect()}) == tags
    assert Counter(tuple(r) for r in catalog.review_rollups(spark, base).collect()) == Counter(buckets)
    board, cumulative, _ = _leaderboard(buckets)
    got = [tuple(r) for r in catalog.monthly_leaderboard(spark, base).orderBy("month", "rank").collect()]
    assert got == board
    got_cum = {(r.name, r.month): r.cumulative_up for r in catalog.cumulative_upvotes(spark, base).collect()}
    assert got_cum == cumulative


def test_detail_variants(spark):
    # made-up catalog lines: Python-dict text with None bounds, an empty chart, a cut-off detail and a bundle
    def line(detail, name, date="1 Jan, 2019"):
        return "\t".join(["img", detail, "¥ 1", "¥ 1", "ok", date, name])

    py = "{'reviewsChart': {'start_date': None, 'end_date': 1.5E9, 'rollup_type': 'month', 'rollups': " \
         "[{'date': 1483228800.0, 'recommendations_up': 2, 'recommendations_down': 1}]}, " \
         "'user_tags': ['Open World', 'Co-op'], 'flag': True}"
    rows = [(0, line(py, "A")), (1, line("{'reviewsChart': '', 'user_tags': ['X']}", "B")),
            (2, line("{'reviewsChart': {'rollups': [", "C")), (3, line("bundle", "D")), (4, line(py, "E", "")),
            (5, line("{\"user_tags\": []}", "F")), (6, "a\tb\tc")]
    lines = spark.createDataFrame([(n, dt.datetime(2019, 1, 1), v) for n, v in rows],
                                  "line_no BIGINT, received_at TIMESTAMP, value STRING")
    from playlens.operators import catalog as cat

    details = {r.name: r for r in cat.expand_game_detail(cat.used_games(lines)).collect()}
    assert set(details) == {"A", "B", "F"}
    assert details["A"].start_date is None and details["A"].end_date == 1500000000
    assert details["B"].user_tags == ["X"] and details["B"].rollup_type is None
    tags = {(r.name, r.position, r.tag) for r in cat.explode_tags(cat.expand_game_detail(cat.used_games(lines))).collect()}
    assert tags == {("A", 0, "OpenWorld"), ("A", 1, "Co-op"), ("B", 0, "X")}
    assert cat.review_rollups(cat.expand_game_detail(cat.used_games(lines))).count() == 0


def _docs(path):
    out = {}
    for name, (line_no, f) in _used(path).items():
        d = _detail(f[1])
        if d is not None:
            out[name] = (f, d)
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_catalog_views_match_plain_python(spark, data_root, sf):
    base = f"{data_root}/{sf}"
    path = f"{base}/catalog_feed.parquet"
    docs = _docs(path)
    tags, buckets = _brute(path)

    got_tags = {(r.name, r.position, r.tag) for r in catalog.explode_tags(spark, base).collect()}
    assert got_tags == {(n, i, t.replace(" ", "")) for n, (f, d) in docs.items()
                        for i, t in enumerate(d.get("user_tags") or [])}

    got_docs = {r.name: (r.date, r.original_price, r.price, r.discounted, r.tag_count)
                for r in catalog.query_catalog_documents(spark, base).collect()}
    assert got_docs == {n: (f[5], f[2], f[3], f[3] != f[2], len(d.get("user_tags") or [])) for n, (f, d) in docs.items()}

    cloud = [(r.rank, r.label, r.value) for r in catalog.tag_cloud(spark, base).orderBy("rank").collect()]
    ordered = sorted(tags.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:350]
    assert cloud == [(i + 1, t, n) for i, (t, n) in enumerate(ordered)]

    assert {r.name for r in catalog.distinct_games(spark, base).collect()} == {b[0] for b in buckets}
    kept = Counter(b for b in buckets if b[1] in EPOCH)
    assert Counter(tuple(r) for r in catalog.restrict_to_months(spark, base).collect()) == kept

    board, cumulative, by_game = _leaderboard(buckets)
    top = []
    for m in MONTHS:
        ranked = sorted((-s[m], n) for n, s in by_game.items() if m in s)[:10]
        top += [(m, i + 1, n, -v) for i, (v, n) in enumerate(ranked)]
    got_top = [tuple(r) for r in catalog.monthly_top_games(spark, base).orderBy("month", "rank").collect()]
    assert got_top == top

    carry = {}
    for name, series in by_game.items():
        first = min(series)
        total = 0
        for m in MONTHS[MONTHS.index(first):]:
            total += series.get(m, 0)
            carry[(name, m)] = total
    got_carry = {(r.name, r.month): r.cumulative_up for r in catalog.cumulative_upvotes_carry(spark, base).collect()}
    assert got_carry == carry

    series = {r.name: [(x.time, x.up) for x in r.series] for r in catalog.game_review_series(spark, base).collect()}
    want_series = {n: [(int(dt.datetime(m.year, m.month, 1, tzinfo=dt.timezone.utc).timestamp()), s[m]) for m in sorted(s)]
                   for n, s in by_game.items()}
    assert series == want_series

    export = [tuple(r) for r in catalog.ranking_export(spark, base).collect()]
    assert export == [(n, "game", v, m.strftime("%Y/%m"), k) for m, k, n, v in board]

    frames = {r.month: r for r in catalog.ranking_frames(spark, base).collect()}
    assert sorted(frames) == MONTHS
    for m in MONTHS:
        items = [(i.id, i.label, i.value) for i in frames[m].items]
        assert items == [(k, n, v) for mm, k, n, v in board if mm == m]
        assert frames[m].title == f"截止{m.year:04d}年{m.month:02d}月好评累计总数"
        assert set(frames[m].colors) == {n for _, n, _ in items}
    colour = {}
    for f in frames.values():
        for name, c in f.colors.items():
            assert colour.setdefault(name, c) == c
            channels = [int(x) for x in c[len("rgb("):-1].split(", ")]
            assert c.startswith("rgb(") and len(channels) == 3 and all(0 <= x <= 254 for x in channels)


def test_leaderboard_sql_rerun_keeps_rows_once(spark, sf0001, scratch_dir):
    url = f"jdbc:derby:{scratch_dir}/db;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    first = sorted(catalog.leaderboard_sql_roundtrip(spark, sf0001, url, props).collect())
    second = sorted(catalog.leaderboard_sql_roundtrip(spark, sf0001, url, props).collect())
    assert first == second
    want = sorted((r.name, r.cumulative_up, r.rank) for r in catalog.monthly_leaderboard_frame(spark, sf0001).collect())
    assert sorted((r.name, r.recommendations_up, r.rank) for r in first) == want


def test_catalog_feed_export_round_trip(spark, data_root):
    from playlens.operators import catalog as cat
    from playlens.sources.feeds import accepted

    base = f"{data_root}/odd"
    rows = accepted(cat.ingest_catalog(catalog._lines(spark, base)))
    lines = catalog.export_catalog_feed(spark, base).withColumnRenamed("line", "value")
    again = accepted(cat.ingest_catalog(lines))
    assert sorted(again.collect()) == sorted(rows.collect())


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _as_long(v):
    return None if v is None else int(float(v))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_expand_game_detail_matches_plain_python(spark, data_root, sf):
    base = f"{data_root}/{sf}"
    want = {}
    for name, (f, d) in _docs(f"{base}/catalog_feed.parquet").items():
        chart = d.get("reviewsChart")
        chart = chart if isinstance(chart, dict) else {}
        reviews = d.get("user_reviews")
        rollups = chart.get("rollups")
        want[name] = (
            d.get("support_tags"), d.get("user_tags"),
            None if reviews is None else {k: _as_text(v) for k, v in reviews.items()},
            chart.get("rollup_type"), _as_long(chart.get("start_date")), _as_long(chart.get("end_date")),
            None if rollups is None else [(_as_long(b.get("date")), _as_long(b.get("recommendations_up")),
                                           _as_long(b.get("recommendations_down"))) for b in rollups],
        )
    got = {}
    for r in catalog.expand_game_detail(spark, base).collect():
        got[r.name] = (r.support_tags, r.user_tags, r.user_reviews, r.rollup_type, r.start_date, r.end_date,
                       None if r.rollups is None else [tuple(b) for b in r.rollups])
    assert got == want


def test_calendar_has_34_utc_month_starts(spark):
    from pyspark.sql import functions as F

    from playlens.functions.calendar import is_calendar_month_start

    starts = sorted(EPOCH)
    assert len(starts) == 34 and starts[0] == 1483228800 and starts[-1] == 1569888000
    probe = starts + [1483228800 + 8 * 3600, 1480550400, 1572566400]
    df = spark.createDataFrame([(t,) for t in probe], "t BIGINT")
    kept = sorted(r.t for r in df.filter(is_calendar_month_start(F.col("t"))).collect())
    assert kept == starts
