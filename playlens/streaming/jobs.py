"""The streaming jobs: catalog, activity, comments, clicks, follows and film ratings."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from playlens.operators import activity as act
from playlens.operators import catalog as cat
from playlens.operators import logs
from playlens.operators.graph import extend_components
from playlens.sinks.versions import newest_version, read_newest, replace_table, version_number
from playlens.sources.feeds import (accepted, catalog_use_reason, parse_activity, parse_catalog, parse_clicks,
                                    parse_comments, parse_edge_lines, parse_films, rejects)
from playlens.streaming.sinks import latest_batch, read_batches, write_batch

TAG_SCHEMA = "tag STRING, number BIGINT"
BUCKET_SCHEMA = "name STRING, time BIGINT, recommendations_up BIGINT, recommendations_down BIGINT"


# Micro-batch intervals of the continuously running jobs: 5 s, and 60 s for clicks.
CATALOG_INTERVAL = ACTIVITY_INTERVAL = COMMENT_INTERVAL = "5 seconds"
CLICK_INTERVAL = "60 seconds"


def run_to_end(writer, checkpoint: str, interval: str | None = None):
    """Start a query with its checkpoint.

    Without ``interval`` it processes what is available now and stops, and
    the call waits for it. With ``interval`` (for example ``"5 seconds"``) it
    keeps running on that processing-time trigger and the running query is
    returned.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if interval:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def running_counts(rows: DataFrame, keys: list[str], name: str, out: str, checkpoint: str,
                   interval: str | None = None):
    """All-time counts per key, kept in the query's state store; the full table is
    emitted every micro-batch and stored as that batch's snapshot."""
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return run_to_end(counts.writeStream.outputMode("complete").foreachBatch(
        lambda df, bid: write_batch(df, out, bid)), checkpoint, interval)


def per_batch(rows: DataFrame, aggregate, out: str, checkpoint: str, interval: str | None = None):
    """Apply a batch ``aggregate`` to each micro-batch on its own (a tumbling
    processing-time window) and store its result under the batch id."""
    return run_to_end(rows.writeStream.foreachBatch(
        lambda df, bid: write_batch(aggregate(df), out, bid)), checkpoint, interval)


# ------------------------------------------------------------------ catalog
GAME_SCHEMA = "line_no BIGINT, name STRING, game_detail STRING"


def _first_line(name: tuple[str], lines: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The lowest line of a name that no earlier micro-batch had; nothing for a known name."""
    if not state.exists:
        first = min((part.loc[[part["line_no"].idxmin()]] for part in lines), key=lambda row: row["line_no"].iloc[0])
        state.update((int(first["line_no"].iloc[0]),))
        yield first


def new_games(lines: DataFrame) -> DataFrame:
    """``GAME_SCHEMA`` rows of the catalog stream's usable lines, once for each game name.

    The names seen so far are keyed state of the query, so a micro-batch costs
    what its own lines cost, however many games there are.
    """
    games = lines.filter(F.col("reason").isNull()).select("line_no", "name", "game_detail")
    return games.groupBy("name").applyInPandasWithState(
        _first_line, GAME_SCHEMA, "line_no BIGINT", "append", GroupStateTimeout.NoTimeout)


class CatalogBatch:
    """What one micro-batch of newly seen games adds: tag counts to the snapshot, and monthly review buckets.

    Both outputs are keyed by batch id and the snapshot builds on that of
    earlier batches only, so a replayed batch gives the same tables.
    """

    def __init__(self, out: str):
        self.out = out

    def __call__(self, games: DataFrame, batch_id: int) -> None:
        details = cat.expand_game_detail(games.persist())
        delta = cat.tag_counts(cat.explode_tags(details))
        previous = read_newest(games.sparkSession, f"{self.out}/tags", TAG_SCHEMA, before=batch_id)
        snapshot = previous.unionByName(delta).groupBy("tag").agg(F.sum("number").cast("bigint").alias("number"))
        replace_table(snapshot, f"{self.out}/tags", number=batch_id)
        write_batch(cat.review_rollups(details), f"{self.out}/buckets", batch_id)
        games.unpersist()


def catalog_stream(lines: DataFrame, out: str, checkpoint: str, interval: str | None = None):
    """The catalog stream: tag snapshot and monthly buckets of newly seen games; rejected lines go to their own table."""
    split = parse_catalog(lines)
    checked = split.withColumn("reason", F.coalesce(F.col("reason"), catalog_use_reason(split)))
    games = run_to_end(new_games(checked).writeStream.foreachBatch(CatalogBatch(out)), f"{checkpoint}/games", interval)
    rejected = run_to_end(rejects(checked, "line_no").writeStream.format("parquet").option("path", f"{out}/rejects"),
                          f"{checkpoint}/rejects", interval)
    return games, rejected


def tag_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The newest tag-count snapshot."""
    return read_newest(spark, f"{out}/tags", TAG_SCHEMA)


def landed_buckets(spark: SparkSession, out: str) -> DataFrame:
    """Every bucket landed by the catalog stream."""
    return read_batches(spark, f"{out}/buckets", BUCKET_SCHEMA).drop("batch_id")


# ------------------------------------------------------------------ activity
def activity_sales_stream(lines: DataFrame, out: str, checkpoint: str, interval: str | None = None):
    """Running purchase counts per game (state in the checkpoint), the full table
    emitted every micro-batch; rejected lines go to their own table."""
    parsed = parse_activity(lines)
    purchases = act.filter_behavior(accepted(parsed), "purchase")
    q1 = running_counts(purchases, ["game"], "sales", f"{out}/sales", f"{checkpoint}/sales", interval)
    q2 = run_to_end(rejects(parsed, "seq").writeStream.format("parquet").option("path", f"{out}/rejects"),
                    f"{checkpoint}/rejects", interval)
    return q1, q2


def sales_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The newest full table of purchase counts."""
    return latest_batch(spark, f"{out}/sales", "game STRING, sales BIGINT")


def activity_playtime_stream(lines: DataFrame, out: str, checkpoint: str, interval: str | None = None):
    """Playtime sum, count and mean per game for each micro-batch on its own."""
    records = accepted(parse_activity(lines))
    return per_batch(records, act.playtime_stats, f"{out}/playtime", checkpoint, interval)


def batch_playtimes(spark: SparkSession, out: str) -> DataFrame:
    """Per-micro-batch playtime statistics with their batch ids."""
    return read_batches(spark, f"{out}/playtime", "game STRING, total_hours DOUBLE, plays BIGINT, mean_hours DOUBLE")


def game_playtimes_stream(lines: DataFrame, game: str, out: str, checkpoint: str, interval: str | None = None):
    """Every play record of one game appended to a Parquet table (exactly once via the file sink log)."""
    rows = act.game_playtimes(accepted(parse_activity(lines)), game)
    return run_to_end(rows.writeStream.format("parquet").option("path", f"{out}/playtimes"), checkpoint, interval)


# ------------------------------------------------------------------ comments
def comment_stream(lines: DataFrame, blocked: DataFrame, out: str, checkpoint: str, interval: str | None = None):
    """Comments minus blocklisted users (stream-static anti join), running counts per game."""
    kept = logs.drop_blocklisted(accepted(parse_comments(lines)), blocked)
    return running_counts(kept, ["game"], "comments", f"{out}/comments", checkpoint, interval)


def comment_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The newest full table of comment counts."""
    return latest_batch(spark, f"{out}/comments", "game STRING, comments BIGINT")


# ------------------------------------------------------------------ clicks
COUNTERS = {"course": "day DATE, course_id INT, clicks BIGINT", "referrer": "day DATE, host STRING, course_id INT, clicks BIGINT"}
#: The stored totals take in the micro-batches' counts once in so many batches.
FOLD_EVERY = 60


class ClickBatch:
    """Per micro-batch click deltas, day-course and day-host-course, keyed by batch id."""

    def __init__(self, out: str, fold_every: int = FOLD_EVERY):
        self.out, self.fold_every = out, fold_every

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        clicks = accepted(parse_clicks(lines)).persist()
        write_batch(logs.daily_clicks(clicks).select("day", "course_id", "clicks"),
                    f"{self.out}/course_deltas", batch_id)
        write_batch(logs.daily_referrer_clicks(logs.referred_clicks(clicks)).select("day", "host", "course_id", "clicks"),
                    f"{self.out}/referrer_deltas", batch_id)
        clicks.unpersist()
        if (batch_id + 1) % self.fold_every == 0:
            for kind in COUNTERS:
                replace_table(counter_totals(lines.sparkSession, self.out, kind, batch_id), f"{self.out}/{kind}_totals", number=batch_id)


def counter_totals(spark: SparkSession, out: str, kind: str, last: int | None = None) -> DataFrame:
    """Counters of all micro-batches, or of those up to ``last``: the newest stored totals and the deltas of later batches.

    The totals' number is the last batch that they cover. Deltas up to it are
    not read, so writing a covered batch again changes nothing.
    """
    schema = COUNTERS[kind]
    totals = newest_version(spark, f"{out}/{kind}_totals", before=last)
    deltas = read_batches(spark, f"{out}/{kind}_deltas", schema)
    if last is not None:
        deltas = deltas.filter(F.col("batch_id") <= last)
    if totals:
        covered = spark.read.schema(schema).parquet(totals)
        deltas = deltas.filter(F.col("batch_id") > version_number(totals)).drop("batch_id").unionByName(covered)
    keys = [c for c in deltas.columns if c not in ("clicks", "batch_id")]
    return deltas.groupBy(*keys).agg(F.sum("clicks").cast("bigint").alias("clicks"))


def click_stream(lines: DataFrame, out: str, checkpoint: str, interval: str | None = None, fold_every: int = FOLD_EVERY):
    """The click stream: per-batch day-course and day-host-course deltas, folded into totals from time to time."""
    return run_to_end(lines.writeStream.foreachBatch(ClickBatch(out, fold_every)), checkpoint, interval)


def course_counters(spark: SparkSession, out: str) -> DataFrame:
    """Click counters per day and course, with their row key."""
    return counter_totals(spark, out, "course").select(
        "day", "course_id",
        F.concat(F.date_format("day", "yyyyMMdd"), F.lit("_"), F.col("course_id").cast("string")).alias("row_key"),
        "clicks")


def batch_click_counts(spark: SparkSession, out: str) -> DataFrame:
    """The stored per-micro-batch click counts per day and course, with their batch id."""
    return read_batches(spark, f"{out}/course_deltas", COUNTERS["course"])


def referrer_counters(spark: SparkSession, out: str) -> DataFrame:
    """Click counters per day, referring host and course, with their row key."""
    return counter_totals(spark, out, "referrer").select(
        "day", "host", "course_id",
        F.concat_ws("_", F.date_format("day", "yyyyMMdd"), "host", F.col("course_id").cast("string")).alias("row_key"),
        "clicks")


# ------------------------------------------------------------------ follows
COMPONENT_SCHEMA = "id BIGINT, component BIGINT"


class FollowBatch:
    """Keeps the components of the follow graph up to date as follow lines land.

    Each micro-batch extends the table that the batches before it left, so a
    batch that runs again gives the same table.
    """

    def __init__(self, out: str):
        self.table = f"{out}/components"

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        edges = accepted(parse_edge_lines(lines)).select("src", "dst").persist()
        before = read_newest(lines.sparkSession, self.table, COMPONENT_SCHEMA, before=batch_id)
        replace_table(extend_components(before, edges), self.table, number=batch_id)
        edges.unpersist()


def follow_stream(lines: DataFrame, out: str, checkpoint: str, interval: str | None = None):
    """The follow stream: the weakly connected component of every player seen so far."""
    return run_to_end(lines.writeStream.foreachBatch(FollowBatch(out)), checkpoint, interval)


def component_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The newest table of players and their components."""
    return read_newest(spark, f"{out}/components", COMPONENT_SCHEMA)


# ------------------------------------------------------------------ films
def film_stream(lines: DataFrame, out: str, checkpoint: str, interval: str | None = None):
    """The film stream: parsed ratings appended to a Parquet table."""
    rows = accepted(parse_films(lines))
    return run_to_end(rows.writeStream.format("parquet").option("path", f"{out}/films"), checkpoint, interval)
