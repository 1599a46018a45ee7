"""Parsing raw feed lines into typed records.

Every parser is a pure column transformation, so it serves a batch DataFrame
and a streaming DataFrame alike. Each returns all candidate rows with a
``reason`` column: NULL for accepted records, otherwise why the line was set
aside. ``accepted`` and ``rejects`` split the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.text import decimal_or_null, field

CATALOG_FIELDS = ["img_src", "game_detail", "original_price", "price", "review_summary", "date", "name"]


def accepted(parsed: DataFrame) -> DataFrame:
    """The accepted rows of a parsed feed, without the ``reason`` column."""
    return parsed.filter(F.col("reason").isNull()).drop("reason")


def rejects(parsed: DataFrame, key: str) -> DataFrame:
    """The rejects table: the line key and the reason it was set aside."""
    return parsed.filter(F.col("reason").isNotNull()).select(key, "reason")


def _first_reason(*cases: tuple[Column, str]) -> Column:
    out = None
    for cond, text in cases:
        out = F.when(cond, F.lit(text)) if out is None else out.when(cond, F.lit(text))
    return out


# ---------------------------------------------------------------- activity
def parse_activity(lines: DataFrame) -> DataFrame:
    """``user⇥game⇥behavior⇥duration`` records from the activity topic.

    Text is kept verbatim; the duration is NULL unless field 4 is a plain
    decimal number. Fields past the fourth are ignored.
    """
    parts = F.split(F.col("value"), "\t", -1)
    return lines.select(
        "seq",
        "received_at",
        field(parts, 0).alias("user"),
        field(parts, 1).alias("game"),
        field(parts, 2).alias("behavior"),
        decimal_or_null(field(parts, 3)).alias("duration"),
        _first_reason(
            (F.col("value").isNull(), "null value"),
            (F.size(parts) < 4, "fewer than 4 fields"),
        ).alias("reason"),
    )


# ---------------------------------------------------------------- catalog
def parse_catalog(lines: DataFrame) -> DataFrame:
    """The seven tab-separated catalog fields, verbatim; extra fields ignored."""
    parts = F.split(F.col("value"), "\t", -1)
    cols = [field(parts, i).alias(name) for i, name in enumerate(CATALOG_FIELDS)]
    return lines.select(
        "line_no",
        *cols,
        _first_reason(
            (F.col("value").isNull(), "null value"),
            (F.col("value") == "", "empty line"),
            (F.size(parts) < 7, "fewer than 7 fields"),
        ).alias("reason"),
    )


def catalog_use_reason(catalog: DataFrame) -> Column:
    """Why a split catalog row is not a released single game (NULL when it is)."""
    return _first_reason(
        (F.col("game_detail") == "", "empty detail"),
        (F.col("game_detail") == "bundle", "bundle"),
        (F.col("date") == "", "unreleased"),
        (F.col("name") == "", "empty name"),
    )


# ---------------------------------------------------------------- comments
def parse_comments(lines: DataFrame) -> DataFrame:
    """``user,game,time,comment`` split at the first three commas only."""
    parts = F.split(F.col("value"), ",", 4)
    comment_time = field(parts, 2)
    return lines.select(
        "line_no",
        field(parts, 0).alias("user"),
        field(parts, 1).alias("game"),
        comment_time.alias("comment_time"),
        F.try_to_date(comment_time, "yyyy-MM-dd").alias("comment_date"),
        field(parts, 3).alias("comment"),
        _first_reason(
            (F.col("value").isNull(), "null value"),
            (F.size(parts) < 4, "fewer than 4 fields"),
            (field(parts, 1) == "", "empty game"),
        ).alias("reason"),
    )


# ---------------------------------------------------------------- clicks
def parse_clicks(lines: DataFrame, prefix: str = "/class") -> DataFrame:
    """Course clicks from ``ip⇥time⇥request⇥status⇥referrer`` access lines.

    The url is the request's second word; urls under ``prefix`` carry the
    course id as their second path segment up to its last dot.
    """
    parts = F.split(F.col("value"), "\t", -1)
    # The log's local time is UTC; stating the offset keeps the instant independent of the session zone.
    event_time = F.try_to_timestamp(F.concat(field(parts, 1), F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    url = field(F.split(field(parts, 2), " ", -1), 1)
    segment = field(F.split(url, "/", -1), 2)
    id_text = F.regexp_extract(segment, r"^(.*)\.[^.]*$", 1)
    course_id = F.when(segment.contains("."), id_text.try_cast("int"))
    return lines.select(
        "line_no",
        field(parts, 0).alias("ip"),
        event_time.alias("event_time"),
        course_id.alias("course_id"),
        field(parts, 3).try_cast("int").alias("status"),
        field(parts, 4).alias("referrer"),
        _first_reason(
            (F.col("value").isNull(), "null value"),
            (F.size(parts) < 5, "fewer than 5 fields"),
            (event_time.isNull(), "bad time"),
            (url.isNull() | ~url.startswith(prefix), "not a course url"),
            (course_id.isNull(), "bad course id"),
            (course_id == 0, "course 0"),
        ).alias("reason"),
    )


def referrer_host(referrer: Column) -> Column:
    """The referring host: after trailing slashes are removed, the text between
    the first ``//`` and the next ``/``; NULL if there is no such ``/`` or the text is empty."""
    after = F.split(F.regexp_replace(referrer, "/+$", ""), "//", 2)
    return F.nullif(F.regexp_extract(F.get(after, F.lit(1)), "^([^/]+)/", 1), F.lit(""))


# ---------------------------------------------------------------- films
def parse_films(lines: DataFrame) -> DataFrame:
    """``star⇥bd⇥quote⇥title`` film ratings; a non-numeric star is NULL."""
    parts = F.split(F.col("value"), "\t", -1)
    return lines.select(
        "line_no",
        decimal_or_null(field(parts, 0)).alias("star"),
        field(parts, 1).alias("bd"),
        field(parts, 2).alias("quote"),
        field(parts, 3).alias("title"),
        _first_reason(
            (F.col("value").isNull(), "null value"),
            (F.size(parts) < 4, "fewer than 4 fields"),
        ).alias("reason"),
    )


# ---------------------------------------------------------------- follow graph
EDGE_PATTERN = r"^\s*([+-]?[0-9]+)\s+([+-]?[0-9]+)\s*$"


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Directed edges from ``src dst`` lines separated by any run of white space.

    Blank lines and lines starting with ``#`` are skipped (no row at all);
    other lines that are not exactly two integers are rejected.
    """
    value = F.col("value")
    src = F.regexp_extract(value, EDGE_PATTERN, 1).try_cast("bigint")
    dst = F.regexp_extract(value, EDGE_PATTERN, 2).try_cast("bigint")
    skipped = value.isNull() | value.rlike(r"^\s*$") | value.startswith("#")
    return lines.filter(~skipped).select(
        "line_no",
        src.alias("src"),
        dst.alias("dst"),
        _first_reason(
            (~value.rlike(EDGE_PATTERN), "not two integers"),
            (src.isNull() | dst.isNull(), "id out of range"),
        ).alias("reason"),
    )


def parse_label_lines(lines: DataFrame) -> DataFrame:
    """``id,name`` labels read as CSV with ``"`` quoting; an empty name is NULL."""
    parsed = F.from_csv(F.col("value"), "id STRING, name STRING", {"quote": '"', "escape": '"'})
    ident = parsed["id"].try_cast("bigint")
    return lines.select(
        "line_no",
        ident.alias("id"),
        F.when(parsed["name"] != "", parsed["name"]).alias("name"),
        _first_reason(
            (F.col("value").isNull(), "null value"),
            (ident.isNull(), "id not an integer"),
        ).alias("reason"),
    )
