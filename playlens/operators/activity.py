"""Player activity: behaviour filters, sales, playtime statistics and bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.operators.ids import dense_ids

PLAYTIME_BANDS = [(None, 1.0, "<1"), (1.0, 10.0, "1-10"), (10.0, 100.0, "10-100"), (100.0, 1000.0, "100-1000"),
                  (1000.0, None, "1000+")]


def filter_behavior(records: DataFrame, behavior: str) -> DataFrame:
    """Records whose behaviour equals ``behavior`` exactly (case and spaces count)."""
    return records.filter(F.col("behavior") == behavior)


def play_records(records: DataFrame) -> DataFrame:
    """Play records with a readable duration."""
    return filter_behavior(records, "play").filter(F.col("duration").isNotNull())


def game_playtimes(records: DataFrame, game: str) -> DataFrame:
    """Every play record of one game as ``(seq, user, duration)``; no aggregation."""
    return filter_behavior(records, "play").filter(F.col("game") == game).select("seq", "user", "duration")


def game_sales(records: DataFrame) -> DataFrame:
    """Purchase records per game (also valid on a stream, in complete mode)."""
    return filter_behavior(records, "purchase").groupBy("game").agg(F.count(F.lit(1)).alias("sales"))


def playtime_stats(records: DataFrame) -> DataFrame:
    """Sum, number and mean of play durations per game."""
    return play_records(records).groupBy("game").agg(
        F.sum("duration").alias("total_hours"),
        F.count(F.lit(1)).alias("plays"),
    ).withColumn("mean_hours", F.col("total_hours") / F.col("plays"))


def game_play_profile(records: DataFrame) -> DataFrame:
    """Play records and the longest play per game."""
    return play_records(records).groupBy("game").agg(
        F.count(F.lit(1)).alias("plays"), F.max("duration").alias("max_hours")
    )


def playtime_band(hours: Column) -> Column:
    """The chart band of a duration; lower bounds included, negatives fall in ``<1``."""
    out = None
    for low, high, label in PLAYTIME_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (hours >= low)
        if high is not None:
            cond = cond & (hours < high)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def playtime_distribution(records: DataFrame) -> DataFrame:
    """Play records per game and playtime band."""
    return play_records(records).groupBy("game", playtime_band(F.col("duration")).alias("band")).agg(
        F.count(F.lit(1)).alias("plays")
    )


def approx_playtime_quantiles(records: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile per game from mergeable sketches.

    ``percentile_approx`` aggregates partially on each map task, so a game
    that holds a tenth of all rows never gathers its durations in one place.
    Its rank error is at most ``plays / accuracy``: 0.1% of a game's plays by
    default, a tenth of what the playtime chart tolerates, with sketches ten
    times smaller than the function's default.
    """
    return play_records(records).groupBy("game").agg(
        F.count(F.lit(1)).alias("plays"),
        F.percentile_approx("duration", [0.5, 0.9], accuracy).alias("_q"),
    ).select("game", "plays", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def first_appearance_ids(records: DataFrame, key: str, id_col: str, order: str = "seq") -> DataFrame:
    """Dense ids 1..n per distinct ``key`` in order of its first record."""
    firsts = records.groupBy(key).agg(F.min(order).alias(f"first_{order}"))
    return dense_ids(firsts, [f"first_{order}"], id_col).withColumn(id_col, F.col(id_col).cast("int"))


def shortest_decimal(number: Column) -> Column:
    """The shortest decimal text that reads back to the same double.

    Some Java versions print 2e23 as 1.9999999999999998E23. Numbers with an
    exponent are therefore also written with 15, 16 and 17 digits, and the
    shortest text that reads back is taken.
    """
    plain = number.cast("string")
    written = [F.regexp_replace(F.format_string(f"%.{digits - 1}e", number), r"(\.\d+?)0*e\+?(-?)0*(\d+)$", "$1E$2$3")
               for digits in (15, 16, 17)]
    found = [F.when(text.try_cast("double") == number, F.struct(F.length(text), text)) for text in (plain, *written)]
    return F.when(plain.contains("E"), F.least(*found)["col2"]).otherwise(plain)


def feed_lines(records: DataFrame) -> DataFrame:
    """Tab-separated feed lines that the activity parser reads back to the same records.

    A NULL field becomes an empty field (``concat_ws`` would skip it).
    """
    duration = F.coalesce(shortest_decimal(F.col("duration")), F.lit(""))
    cols = [F.coalesce(F.col(c), F.lit("")) for c in ("user", "game", "behavior")]
    return records.select("seq", F.concat_ws("\t", *cols, duration).alias("line"))
