"""What happened to each game: sales under discounts, players who stay, and what all sources know of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.operators.activity import filter_behavior, play_records

DAY_SECONDS = 86_400


def discount_sales(listings: DataFrame, purchases: DataFrame, until: Column) -> DataFrame:
    """Per listed game: purchases while it was discounted, at full price and before its first listing, and the days of each.

    A listing holds from its ``received_at`` until the game's next one, the
    last one until ``until``; of listings at the same time the highest
    ``line_no`` counts. A game's listings are few and travel as one array to
    its purchases, which are counted where they are.
    """
    discounted = ~F.col("price").eqNullSafe(F.col("original_price"))
    last = listings.groupBy("name", "received_at").agg(F.max_by(discounted, "line_no").alias("discounted"))
    following = F.lead("received_at").over(Window.partitionBy("name").orderBy("received_at"))
    ends = F.least(F.coalesce(following, until), until)
    days = F.greatest(F.lit(0.0), (F.unix_micros(ends) - F.unix_micros("received_at")) / (1e6 * DAY_SECONDS))
    held = last.withColumn("days", F.coalesce(days, F.lit(0.0))).groupBy("name").agg(
        F.sum(F.when(F.col("discounted"), F.col("days")).otherwise(0.0)).alias("discount_days"),
        F.sum(F.when(~F.col("discounted"), F.col("days")).otherwise(0.0)).alias("full_price_days"),
        F.collect_list(F.struct("received_at", "discounted")).alias("prices"))
    bought = purchases.select(F.col("game").alias("name"), F.col("received_at").alias("bought_at"))
    current = F.array_max(F.filter("prices", lambda p: p["received_at"] <= F.col("bought_at")))["discounted"]
    counts = bought.join(held.select("name", "prices"), "name").select("name", current.alias("discounted")).groupBy("name").agg(
        F.count_if("discounted").alias("discount_sales"), F.count_if(~F.col("discounted")).alias("full_price_sales"),
        F.count_if(F.col("discounted").isNull()).alias("earlier_sales"))
    sales = ["discount_sales", "full_price_sales", "earlier_sales"]
    return held.join(counts, "name", "left").fillna(0, sales).select(
        F.col("name").alias("game"), *sales, "discount_days", "full_price_days")


def game_retention(records: DataFrame) -> DataFrame:
    """Per game and number of months: players who started that long ago, and those who played again exactly then.

    A player starts a game in the first UTC month with a play record of it.
    Months count back from the latest month with any play record.
    """
    at = F.to_utc_timestamp("received_at", F.current_timezone())
    played = play_records(records).select("game", "user", (F.year(at) * 12 + F.month(at)).alias("month")).distinct()
    # One row for each player and game, with the months as an array of at most the feed's length.
    players = played.groupBy("game", "user").agg(F.min("month").alias("start"), F.collect_list("month").alias("months"))
    last = F.lit(played.agg(F.max("month")).first()[0]).cast("int")
    started = players.groupBy("game", "start").agg(F.count(F.lit(1)).alias("n")).select(
        "game", "n", F.explode(F.sequence(F.lit(0), last - F.col("start"))).alias("months"))
    returned = players.select("game", F.explode(F.transform("months", lambda m: m - F.col("start"))).alias("months")).groupBy(
        "game", "months").agg(F.count(F.lit(1)).alias("returned"))
    return started.groupBy("game", "months").agg(F.sum("n").alias("started")).join(returned, ["game", "months"], "left").fillna(
        0, ["returned"]).select("game", "months", "started", "returned", (F.col("returned") / F.col("started")).alias("share"))


def game_overview(names: DataFrame, tags: DataFrame, records: DataFrame, comments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row for each game that any source names, with its tags, sales, players, hours, comments and reviews.

    Inputs: ``names(game)``, ``tags(game, tag)``, activity records,
    ``comments(game, comments)`` and ``reviews(game, voted_up)``. All are added
    up by one grouping; missing counts are 0.
    """
    plays = play_records(records)
    parts = [
        names.select("game"),
        tags.select("game", "tag"),
        filter_behavior(records, "purchase").groupBy("game").agg(F.count(F.lit(1)).alias("purchases")),
        plays.groupBy("game").agg(F.count_distinct("user").alias("players"), F.sum("duration").alias("hours")),
        comments.select("game", "comments"),
        reviews.groupBy("game").agg(F.count(F.lit(1)).alias("reviews"), F.count("voted_up").alias("votes"),
                                    F.count_if("voted_up").alias("positive")),
    ]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    counts = ["purchases", "players", "hours", "comments", "reviews"]
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]
    return every.filter(F.col("game") != "").groupBy("game").agg(
        F.array_sort(F.collect_set("tag")).alias("tags"), *sums,
        F.try_divide(F.sum("positive"), F.sum("votes")).alias("positive_share")).select(
        "game", "tags", "purchases", "players", F.col("hours").cast("double").alias("hours"), "comments", "reviews", "positive_share")


def review_themes(reviews: DataFrame, top: int = 10) -> DataFrame:
    """Per game and opinion, the words that its reviews hold more often than the game's other reviews do.

    Words end at single spaces and count once per review. Only games with
    both opinions count. Leads have one denominator per game, so they are
    compared as whole numbers.
    """
    told = reviews.filter("game_id IS NOT NULL AND review IS NOT NULL AND voted_up IS NOT NULL")
    sizes = told.groupBy("game_id").agg(F.count_if("voted_up").cast("decimal(19,0)").alias("likes"),
                                        F.count_if(~F.col("voted_up")).cast("decimal(19,0)").alias("dislikes")).filter("likes > 0 AND dislikes > 0")
    words = told.select("game_id", "voted_up", F.explode(F.array_distinct(F.split("review", " ", -1))).alias("word")).filter("word <> ''")
    held = words.groupBy("game_id", "word").agg(F.count_if("voted_up").alias("up"), F.count_if(~F.col("voted_up")).alias("down"))
    led = held.join(sizes, "game_id").withColumn("ahead", F.col("up") * F.col("dislikes") - F.col("down") * F.col("likes")).filter("ahead <> 0")
    positive = F.col("ahead") > 0
    shares = F.abs(F.col("up") / F.col("likes").cast("double") - F.col("down") / F.col("dislikes").cast("double"))
    ranked = led.select("game_id", F.when(positive, "positive").otherwise("negative").alias("opinion"), "word",
                        F.when(positive, F.col("up")).otherwise(F.col("down")).alias("reviews"), shares.alias("lead"), F.abs("ahead").alias("by"))
    order = Window.partitionBy("game_id", "opinion").orderBy(F.desc("by"), "word")
    return ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        "game_id", "opinion", "rank", "word", "reviews", "lead")
