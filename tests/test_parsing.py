"""Feed parsing and cleaning on small made-up lines, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F

from playlens.operators import activity as act
from playlens.operators import reviews as rv
from playlens.sources.feeds import accepted, parse_activity, parse_clicks, parse_comments, parse_films, referrer_host
from playlens.sources.tables import API_REVIEW_SCHEMA, SCRAPED_REVIEW_SCHEMA

T = dt.datetime(2019, 10, 1)


def _lines(spark, values, key="line_no"):
    return spark.createDataFrame([(i, T, v) for i, v in enumerate(values)], f"{key} BIGINT, received_at TIMESTAMP, value STRING")


def test_course_ids(spark):
    # made-up access-log lines
    reqs = ["GET /class/42.html HTTP/1.1", "GET /class/0.html HTTP/1.1", "GET /learn/7 HTTP/1.1",
            "GET /class/42.html?x=1 HTTP/1.1", "GET /class/abc.html HTTP/1.1", "GET /class/12 HTTP/1.1", "-"]
    values = [f"10.0.0.1\t2019-10-01 10:00:00\t{r}\t200\t-" for r in reqs]
    values += ["10.0.0.1\t2019-02-30 10:00:00\tGET /class/5.html HTTP/1.1\t200\t-", "short\tline"]
    got = {r.line_no: r.course_id for r in accepted(parse_clicks(_lines(spark, values))).collect()}
    assert got == {0: 42, 3: 42}


def test_referrer_hosts(spark):
    df = spark.createDataFrame([("https://s.example/find?q=a b",), ("https://s.example/",), ("-",),
                                ("https://s.example",), ("http://Host.Test/x/",), ("http:///x",), ("http:///x//y/z",), ("a/b//c/d//e/f",), (None,)], "r STRING")
    got = [r.h for r in df.select(referrer_host(F.col("r")).alias("h")).collect()]
    assert got == ["s.example", None, None, None, "Host.Test", None, None, "c", None]


def test_sales_and_playtime_example(spark):
    # made-up activity records: one purchase and two plays of game G
    lines = _lines(spark, ["u1\tG\tpurchase\t1.0", "u1\tG\tplay\t4.0", "u2\tG\tplay\t2.0"], key="seq")
    records = accepted(parse_activity(lines))
    assert [tuple(r) for r in act.game_sales(records).collect()] == [("G", 1)]
    assert [tuple(r) for r in act.playtime_stats(records).collect()] == [("G", 6.0, 2, 3.0)]


def test_activity_variants(spark):
    values = ["u\tG\tplay\t2.5e3", "u\tG\tPlay\t1", "u\tG\tplay \t1", "u\tG\tplay\tNaN", "u\tG\tplay\t1,5",
              "u\tG\tplay\t", "u\tG\tplay", None, "u\tG\tplay\t.5\textra"]
    rows = {r.seq: r for r in parse_activity(_lines(spark, values, key="seq")).collect()}
    assert rows[0].duration == 2500.0 and rows[0].reason is None
    assert rows[1].behavior == "Play" and rows[2].behavior == "play "
    assert rows[3].duration is None and rows[4].duration is None and rows[5].duration is None
    assert rows[6].reason and rows[7].reason
    assert rows[8].duration == 0.5 and rows[8].reason is None


def test_comment_keeps_commas(spark):
    values = ["1,Game A,2019-10-13,good, very good", "2,,2019-10-13,x", "3,G,2019/10/13,y", "4,G,only"]
    got = {r.line_no: (r.game, r.comment_date, r.comment) for r in accepted(parse_comments(_lines(spark, values))).collect()}
    assert got == {0: ("Game A", dt.date(2019, 10, 13), "good, very good"), 2: ("G", None, "y")}


def test_film_stars(spark):
    got = [(r.star, r.title) for r in accepted(parse_films(_lines(spark, ["7.5\tbd\tq\tT", "暂无评分\tbd\tq\tU", "8\tx"])))
           .orderBy("line_no").collect()]
    assert got == [(7.5, "T"), (None, "U")]


def test_display_cleaning(spark):
    # made-up review rows for the cleaners
    api = spark.createDataFrame([(1, ("g", "好 a😀，b!"), ("u", 1, 1, 3), "好 a😀，b!", True, 0, 0, 0, 0),
                                 (2, ("g", "!!!"), ("u", 1, 1, 3), "x", True, 0, 0, 0, 0)], API_REVIEW_SCHEMA)
    assert [(r.game, r.text) for r in rv.clean_api_reviews(api).collect()] == [("好 ab", "好 ab")]
    cards = spark.createDataFrame([
        (1, ("1", "Map Fan: The Game!"), ("map fan!", "3"), "0", "", "", "推荐", "总时数 1,234.5 小时", "d", "a<br>b"),
        (2, ("1", "X"), ("!!!", "3"), "0", "", "", "推荐", "", "d", "c")], SCRAPED_REVIEW_SCHEMA)
    got = [tuple(r) for r in rv.clean_scraped_reviews(cards).collect()]
    assert got == [(1, "mapfan", "MapFanTheGame", "ab", 1234.5)]
