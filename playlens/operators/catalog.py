"""Store catalog: validation, de-duplication, detail parsing, tags and review buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.text import python_literal_to_json
from playlens.sources.feeds import CATALOG_FIELDS, accepted, catalog_use_reason, parse_catalog

# The detail is parsed in two steps: the top level keeps the chart as raw JSON
# text, so a chart that is not an object (`""`) spoils only the chart, not the tags.
# Fields are read as text first: a field of another kind then leaves the object whole.
DETAIL_SCHEMA = "support_tags STRING, user_tags STRING, user_reviews STRING, reviewsChart STRING, _corrupt_record STRING"
BUCKET_DOUBLE = "STRUCT<date: DOUBLE, recommendations_up: DOUBLE, recommendations_down: DOUBLE>"
CHART_SCHEMA = (
    f"rollup_type STRING, start_date DOUBLE, end_date DOUBLE, rollups ARRAY<{BUCKET_DOUBLE}>, "
    f"recent ARRAY<{BUCKET_DOUBLE}>"
)
JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowSingleQuotes": "true",
    "mode": "PERMISSIVE",
}


def ingest_catalog(lines: DataFrame) -> DataFrame:
    """Split catalog lines; keep lines with at least seven fields (with a ``reason`` column)."""
    return parse_catalog(lines)


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Released single games only: drop empty details, bundles, unreleased and nameless rows."""
    return catalog.filter(catalog_use_reason(catalog).isNull())


def first_per_name(rows: DataFrame, order: str = "line_no") -> DataFrame:
    """The row with the lowest ``order`` per exact name.

    Done as a per-name minimum (partially aggregated before the shuffle, so a
    game listed a million times costs one row per map task) and a semi join
    back on the unique order key, rather than a window over each name.
    """
    firsts = rows.groupBy("name").agg(F.min(order).alias(order))
    return rows.join(firsts, ["name", order], "left_semi")


def pick_per_key(rows: DataFrame, key: str, order_cols: list[str], last: bool = False) -> DataFrame:
    """The row with the lowest (or highest) ``order_cols`` per ``key``.

    One partial aggregation that carries the whole row, so ``rows`` is read
    once; of rows tied on every ordering column one stays. Null keys give no row.
    """
    best = (F.max_by if last else F.min_by)(F.struct(*rows.columns), F.struct(*order_cols))
    return rows.filter(F.col(key).isNotNull()).groupBy(key).agg(best.alias("_row")).select("_row.*")


def used_games(lines: DataFrame) -> DataFrame:
    """Accepted, released, single-game catalog lines, the first per name."""
    return first_per_name(clean_catalog(accepted(ingest_catalog(lines))))


def _bigint(c):
    return c.try_cast("bigint")


def _buckets(arr):
    return F.transform(
        arr,
        lambda b: F.struct(
            _bigint(b["date"]).alias("date"),
            _bigint(b["recommendations_up"]).alias("recommendations_up"),
            _bigint(b["recommendations_down"]).alias("recommendations_down"),
        ),
    )


def expand_game_detail(games: DataFrame) -> DataFrame:
    """Typed columns from each game's detail text (JSON or a printed Python dict).

    Details that are not objects give no row. Tags that are not an array, an
    overview that is not a map and a chart that is not an object are NULL and
    leave the other fields as they are. Float epochs are
    truncated to whole seconds.
    """
    detail = F.from_json(python_literal_to_json(F.col("game_detail")), DETAIL_SCHEMA, JSON_OPTIONS)
    keep = [c for c in games.columns if c != "game_detail"]
    # Each parse sits in a one-element explode: later filters on parsed fields
    # cannot be pushed below it, so every detail is parsed once per row
    # instead of once per predicate that mentions it.
    parsed = games.select(*keep, F.explode(F.array(detail)).alias("_d")).filter(
        F.col("_d").isNotNull() & F.col("_d._corrupt_record").isNull()
    )
    chart_text = F.col("_d.reviewsChart")
    chart = F.when(chart_text.startswith("{"), F.from_json(chart_text, CHART_SCHEMA, JSON_OPTIONS))
    parsed = parsed.select(*keep, "_d", F.explode(F.array(chart)).alias("_c"))
    return parsed.select(
        *keep,
        F.from_json("_d.support_tags", "ARRAY<STRING>").alias("support_tags"),
        F.from_json("_d.user_tags", "ARRAY<STRING>").alias("user_tags"),
        F.from_json("_d.user_reviews", "MAP<STRING, STRING>").alias("user_reviews"),
        F.col("_c.rollup_type").alias("rollup_type"),
        _bigint(F.col("_c.start_date")).alias("start_date"),
        _bigint(F.col("_c.end_date")).alias("end_date"),
        _buckets(F.col("_c.rollups")).alias("rollups"),
        _buckets(F.col("_c.recent")).alias("recent"),
    )


def explode_tags(games: DataFrame) -> DataFrame:
    """One row per user tag, with every space removed; empty lists give no rows."""
    return games.select(
        "name",
        F.posexplode("user_tags").alias("position", "tag"),
    ).select("name", F.col("position").cast("int"), F.replace("tag", F.lit(" "), F.lit("")).alias("tag"))


def tag_counts(tags: DataFrame) -> DataFrame:
    """Occurrences per tag (works on a streaming input in complete mode)."""
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("number"))


def review_rollups(games: DataFrame, grain: str = "month") -> DataFrame:
    """``(name, time, up, down)`` for each bucket of charts of the given grain
    with both bounds set. Other grains are dropped, not re-bucketed; repeated
    buckets stay."""
    charted = games.filter(
        (F.col("rollup_type") == grain) & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    )
    return charted.select("name", F.inline("rollups")).select(
        "name",
        F.col("date").alias("time"),
        "recommendations_up",
        "recommendations_down",
    )


def distinct_games(rollups: DataFrame) -> DataFrame:
    """Names that have at least one bucket."""
    return rollups.select("name").distinct()



def catalog_feed_lines(catalog: DataFrame) -> DataFrame:
    """The seven catalog fields joined by tabs, as the catalog ingest reads them.

    A NULL field is written empty (``concat_ws`` alone would drop it and
    shift the later fields).
    """
    return catalog.select(
        "line_no", F.concat_ws("\t", *[F.coalesce(F.col(c), F.lit("")) for c in CATALOG_FIELDS]).alias("line"))


def tag_cloud(counts: DataFrame, round_no: int = 7, step: int = 50) -> DataFrame:
    """The leading ``round_no * step`` tags by count (ties by tag): a growing prefix.

    A global top-k: ``orderBy().limit()`` plans as a take-ordered, which keeps
    only k rows per partition before the single final merge.
    """
    k = round_no * step
    top = counts.orderBy(F.desc("number"), F.asc("tag")).limit(k)
    w = Window.orderBy(F.desc("number"), F.asc("tag"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("tag").alias("label"),
        F.col("number").alias("value"),
    )


def tag_popularity(games: DataFrame, sales: DataFrame, playtimes: DataFrame) -> DataFrame:
    """Per tag: the games that carry it, their purchases and the hours played in them.

    ``games`` has ``(name, tag)`` rows, ``sales`` and ``playtimes`` one row per game.
    """
    tagged = games.select(F.col("name").alias("game"), "tag").distinct()
    return tagged.join(sales, "game", "left").join(playtimes, "game", "left").groupBy("tag").agg(
        F.count("game").alias("games"), F.coalesce(F.sum("sales"), F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce(F.sum("total_hours"), F.lit(0.0)).alias("hours"))
