"""Store reviews: cleaning, the reviewer-game graph, and per-game and per-player metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.text import SCRAPED_NAME_PUNCTUATION, decimal_or_null, keep_cjk_alnum, strip_chars
from playlens.operators.ids import dense_ids
from playlens.session import ensure_checkpoint_dir


def clean_api_reviews(reviews: DataFrame) -> DataFrame:
    """``(seq, user_id, game, playtime, text)`` with display-safe game names and texts.

    Games whose cleaned names are equal become one game.
    """
    game = keep_cjk_alnum(F.col("game.name"))
    return reviews.filter(F.col("author.user_id").isNotNull()).select(
        "seq",
        F.col("author.user_id").alias("user_id"),
        game.alias("game"),
        F.col("author.playtime_forever").alias("playtime"),
        keep_cjk_alnum(F.coalesce(F.col("review"), F.lit(""))).alias("text"),
    ).filter(F.col("game").isNotNull() & (F.col("game") != ""))


def clean_scraped_reviews(cards: DataFrame) -> DataFrame:
    """Usable user names, punctuation-free game names, plain text and numeric hours."""
    user = keep_cjk_alnum(F.col("user.name"), keep_space=False)
    game = strip_chars(F.col("game.name"), " " + SCRAPED_NAME_PUNCTUATION)
    text = keep_cjk_alnum(F.replace(F.col("content"), F.lit("<br>"), F.lit("")))
    hours_text = F.regexp_replace(F.col("hours"), r"[\x{4e00}-\x{9fa5}, ]", "")
    return cards.select(
        "seq", user.alias("user"), game.alias("game"), text.alias("text"),
        decimal_or_null(hours_text).alias("hours"),
    ).filter(F.col("user").isNotNull() & (F.col("user") != ""))


def review_vertices(clean: DataFrame) -> DataFrame:
    """One vertex per reviewer and per game, in one id space, weighted by review rows.

    Ids follow the order of first appearance: walking reviews by ``seq``, a
    row's user and then its game take the next id when first seen.
    """
    users = clean.groupBy(F.col("user_id").alias("name")).agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("weight")
    ).withColumn("kind", F.lit("user")).withColumn("kind_order", F.lit(0))
    games = clean.groupBy(F.col("game").alias("name")).agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("weight")
    ).withColumn("kind", F.lit("game")).withColumn("kind_order", F.lit(1))
    numbered = dense_ids(users.unionByName(games), ["first_seq", "kind_order"], "id")
    return numbered.select("id", "kind", "name", "weight")


def review_edges(clean: DataFrame, vertices: DataFrame) -> DataFrame:
    """One user-to-game edge per pair; the pair's highest-seq review gives text and playtime."""
    latest = clean.groupBy("user_id", "game").agg(
        F.max(F.struct("seq", "text", "playtime")).alias("r")
    )
    users = vertices.filter(F.col("kind") == "user").select(
        F.col("id").alias("src"), F.col("name").alias("user_id"), F.col("weight").alias("src_weight"))
    games = vertices.filter(F.col("kind") == "game").select(
        F.col("id").alias("dst"), F.col("name").alias("game"), F.col("weight").alias("dst_weight"))
    return latest.join(users, "user_id").join(games, "game").select(
        "src", "dst", "user_id", "game", F.col("r.text").alias("text"), F.col("r.playtime").alias("playtime"),
        "src_weight", "dst_weight",
    )


def prune_review_graph(vertices: DataFrame, edges: DataFrame, weight_above: int = 10, degree_above: int = 6,
                       require_text: bool = True) -> tuple[DataFrame, DataFrame]:
    """Heavy and well-connected part of the reviewer-game graph.

    In order: drop empty-text edges (when ``require_text``); keep edges whose
    both ends weigh more than ``weight_above`` (weights count all review rows);
    count the remaining edges per vertex; keep vertices with more than
    ``degree_above`` of them and the edges between them. Degrees are not
    recomputed after this last step.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    kept = edges
    if require_text:
        kept = kept.filter(F.col("text") != "")
    kept = kept.filter((F.col("src_weight") > weight_above) & (F.col("dst_weight") > weight_above))
    # Both the degree count and the final edge filter read these edges: materialise them once.
    kept = kept.checkpoint(eager=True)
    deg = kept.select(F.explode(F.array("src", "dst")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("degree"))
    strong = deg.filter(F.col("degree") > degree_above)
    kept_v = vertices.join(strong, "id")
    ids = strong.select("id")
    kept_e = (kept.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
              .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return kept_v, kept_e


def popular_game_graph(clean_cards: DataFrame, weight_above: int = 15) -> tuple[DataFrame, DataFrame]:
    """Edges ``(user, game, text, game_weight)`` with text, for games with more than
    ``weight_above`` cleaned cards, and the set of those games."""
    weights = clean_cards.groupBy("game").agg(F.count(F.lit(1)).alias("game_weight"))
    popular = weights.filter(F.col("game_weight") > weight_above)
    latest = clean_cards.groupBy("user", "game").agg(F.max(F.struct("seq", "text")).alias("r"))
    edges = latest.select("user", "game", F.col("r.text").alias("text")).filter(F.col("text") != "")
    return edges.join(popular, "game").select("user", "game", "text", "game_weight"), popular


def game_engagement(reviews: DataFrame) -> DataFrame:
    """Per game: rows, positive share, share of all reviewers, mean playtime.

    The number of distinct reviewers over the whole table is one scalar,
    computed first and used as a literal.
    """
    total = reviews.agg(F.count_distinct("author.user_id").alias("n")).collect()[0]["n"]
    per_game = reviews.groupBy(F.col("game.id").alias("game_id")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("voted_up"), 1)).alias("_up"),
        F.count("voted_up").alias("_voted"),
        F.avg("author.playtime_forever").alias("mean_playtime"),
    )
    # Distinct reviewers per game as a separate two-step aggregate (no row expansion).
    reviewers = (reviews.select(F.col("game.id").alias("rg"), F.col("author.user_id").alias("u"))
                 .filter(F.col("u").isNotNull()).distinct()
                 .groupBy("rg").agg(F.count(F.lit(1)).alias("_reviewers")))
    joined = per_game.join(reviewers, per_game["game_id"].eqNullSafe(reviewers["rg"]), "left")
    share = F.coalesce(F.col("_reviewers"), F.lit(0)) / F.lit(total) if total else F.lit(None).cast("double")
    return joined.select(
        "game_id", "reviews",
        F.when(F.col("_voted") > 0, F.col("_up") / F.col("_voted")).alias("positive_share"),
        share.alias("reviewer_share"),
        "mean_playtime",
    )


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per player: distinct games, review rows and total playtime over the latest review of each game."""
    pairs = reviews.filter(F.col("author.user_id").isNotNull()).groupBy(
        F.col("author.user_id").alias("user_id"), F.col("game.id").alias("game_id")
    ).agg(F.count(F.lit(1)).alias("rows"),
          F.max(F.struct(F.col("seq"), F.col("author.playtime_forever").alias("p"))).alias("last"))
    return pairs.groupBy("user_id").agg(
        F.count("game_id").alias("games"),
        F.sum("rows").cast("bigint").alias("reviews"),
        F.coalesce(F.sum("last.p"), F.lit(0)).cast("bigint").alias("total_playtime"),
    )


def approx_game_reach(reviews: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Rows and approximate distinct reviewers per game (HyperLogLog++ sketches merged per game).

    ``rsd`` 0.015 gives 8,192 registers (about 6 KB per game and task): a
    relative standard error of 1.5% for large counts, and under one for counts
    up to a hundred, where the sketch counts exactly enough to stay within 3.
    """
    return reviews.groupBy(F.col("game.id").alias("game_id")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.approx_count_distinct("author.user_id", rsd).alias("reviewers"),
    )


def game_competition(reviews: DataFrame, slice_games: int = 64, max_slices: int = 4096) -> DataFrame:
    """Shared reviewers and Jaccard overlap for every pair of games with a common reviewer.

    A pair's shared count sums, over reviewers, one per reviewer who reviewed
    both games. The self-join on reviewer is salted: a reviewer with ``k``
    games has the left side of its rows cut into ``ceil(k / slice_games)``
    slices (at most ``max_slices``) and the right side copied once per slice,
    so one task pairs at most ``slice_games`` games with that reviewer's ``k``
    instead of all ``k * k`` pairs of a reviewer who reviewed everything. Pair
    counts are partially aggregated before the shuffle.
    """
    rg = reviews.filter(F.col("author.user_id").isNotNull() & F.col("game.id").isNotNull()).select(
        F.col("author.user_id").alias("user"), F.col("game.id").alias("game")
    ).distinct()
    sizes = rg.groupBy("game").agg(F.count(F.lit(1)).alias("n"))
    per_user = rg.groupBy("user").agg(F.count(F.lit(1)).alias("k"))
    slices = F.least(F.ceil(F.col("k") / slice_games), F.lit(max_slices)).cast("int")
    tagged = rg.join(per_user, "user").withColumn("slices", slices)
    left = tagged.select("user", F.col("game").alias("game_a"),
                         F.pmod(F.xxhash64("game"), F.col("slices")).cast("int").alias("salt"))
    right = tagged.select("user", F.col("game").alias("game_b"),
                          F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("salt"))
    pairs = left.join(right, ["user", "salt"]).filter(F.col("game_a") < F.col("game_b"))
    shared = pairs.groupBy("game_a", "game_b").agg(F.count(F.lit(1)).alias("shared"))
    na = sizes.select(F.col("game").alias("game_a"), F.col("n").alias("na"))
    nb = sizes.select(F.col("game").alias("game_b"), F.col("n").alias("nb"))
    return shared.join(na, "game_a").join(nb, "game_b").select(
        "game_a", "game_b", "shared",
        (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("jaccard"),
    )


FEATURE_COLUMNS = ["num_games_owned", "num_reviews", "playtime_forever", "voted_up", "votes_up", "votes_funny",
                   "comment_count"]


def reviewer_features(reviews: DataFrame) -> DataFrame:
    """Seven unscaled doubles per review; rows with a NULL author or input are left out."""
    values = [
        F.col("author.num_games_owned"), F.col("author.num_reviews"), F.col("author.playtime_forever"),
        F.col("voted_up").cast("int"), F.col("votes_up"), F.col("votes_funny"), F.col("comment_count"),
    ]
    complete = F.col("author").isNotNull()
    for v in values:
        complete = complete & v.isNotNull()
    return reviews.filter(complete).select("seq", F.array(*[v.cast("double") for v in values]).alias("features"))


def communities(vertices: DataFrame, components: DataFrame) -> DataFrame:
    """Vertices with their component and its number of players and games."""
    members = vertices.select("id", "kind", "name").join(components, "id")
    sizes = members.groupBy("component").agg(
        F.count_if(F.col("kind") == "user").alias("players"), F.count_if(F.col("kind") == "game").alias("games"))
    return members.join(sizes, "component").select("component", "id", "kind", "name", "players", "games")
