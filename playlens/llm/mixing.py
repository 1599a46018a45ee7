"""Mix sources to target weights: budgets flow down a tree of domains, languages and sources.

Every node splits its budget among its children by weight. A child that has
too little text gets what it has, and its siblings share the rest; only what a
whole branch can't supply goes back to the branch's own siblings. Each source
then contributes a prefix of its documents in a seeded order, once more for
each further epoch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from playlens.llm.common import keep_rows, stored

LEVELS = ["domain", "language", "origin"]
SLICES = 4_096
MOST_SOURCES = 100_000


def split_budget(amount: float, weights: Mapping, supply: Mapping) -> dict:
    """``amount`` split by weight, no share above its supply; what one can't use goes to the others by weight."""
    given, open_ = dict.fromkeys(supply, 0.0), {k for k in supply if weights.get(k, 0) > 0 and supply[k] > 0}
    while open_ and amount > 0:
        total = sum(weights[k] for k in open_)
        full = {k for k in open_ if amount * weights[k] / total >= supply[k]}
        if not full:
            return given | {k: amount * weights[k] / total for k in open_}
        for k in full:
            given[k] = float(supply[k])
        amount -= sum(supply[k] for k in full)
        open_ -= full
    return given


def budgets(supply: Mapping[tuple, int], amount: float, weights: Mapping[tuple, float], epochs: int) -> dict[tuple, float]:
    """Tokens to take from each source ``(domain, language, origin)``.

    ``weights`` holds the weight of any node by its path, such as
    ``("web", "en")``; siblings without one weigh 1. A source supplies its
    tokens at most ``epochs`` times.
    """
    below: dict[tuple, dict[tuple, int]] = defaultdict(dict)
    room: dict[tuple, int] = defaultdict(int)
    for path, tokens in supply.items():
        for depth in range(len(path) + 1):
            room[path[:depth]] += tokens * epochs
            if depth:
                below[path[:depth - 1]][path[:depth]] = 0
    out, todo = {}, [((), min(amount, room[()]))]
    while todo:
        node, tokens = todo.pop()
        if node in supply:
            out[node] = tokens
        else:
            todo += split_budget(tokens, {k: weights.get(k, 1.0) for k in below[node]},
                                 {k: room[k] for k in below[node]}).items()
    return out


@F.pandas_udf(LongType())
def count_words(texts: pd.Series) -> pd.Series:
    """Words between ASCII white space; null texts have none."""
    return pd.Series([0 if text is None else len(text.split()) for text in texts], dtype="int64")


def mix_sources(docs: DataFrame, share: float = 0.8, weights: Mapping[tuple, float] | None = None,
                epochs: int = 2, seed: int = 0) -> DataFrame:
    """``(doc_id, domain, language, origin, epoch, n_tokens)``: the documents of the mixture, one row for each use.

    The mixture has ``share`` times as many tokens (words) as ``docs``, or
    all that the weighted sources can give in ``epochs``. The domain is the
    column ``domain`` if ``docs`` has one; null domains, languages and sources
    are sources of their own. A source's last document is the last that still
    fits its budget. Documents without words are never chosen. The number of
    sources is bounded (``MOST_SOURCES``), as their budgets are set together.
    """
    domain = F.col("domain").cast("string") if "domain" in docs.columns else F.lit("documents")
    text = F.col("text").cast("string").cast("binary")
    # Filtered once stored: a filter on the count before that would count the words a second time.
    slim = stored(docs.select("doc_id", domain.alias("domain"), F.col("lang").cast("string").alias("language"),
                              F.col("source").cast("string").alias("origin"), count_words(text).alias("n_tokens")),
                  "tokens").filter("n_tokens > 0")
    leaves = slim.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("n")).limit(MOST_SOURCES + 1).collect()
    if len(leaves) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources; group them into fewer origins")
    supply = {tuple(row[:3]): row["n"] for row in leaves}
    wanted = budgets(supply, share * sum(supply.values()), weights or {}, epochs)
    plan = F.broadcast(docs.sparkSession.createDataFrame(
        [(*leaf, int(tokens // supply[leaf]), int(tokens % supply[leaf])) for leaf, tokens in wanted.items()],
        "domain string, language string, origin string, whole int, rest bigint"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LEVELS]
    of_leaf = slim.join(plan.withColumnsRenamed({c: f"_{c}" for c in LEVELS}), same).drop(*[f"_{c}" for c in LEVELS])
    repeats = of_leaf.filter("whole > 0").withColumn("epoch", F.explode(F.expr("sequence(0, whole - 1)")))
    chosen = ["doc_id", *LEVELS, "epoch", "n_tokens"]
    return repeats.select(chosen).unionByName(_prefix(of_leaf, seed).select(chosen))


def _prefix(rows: DataFrame, seed: int) -> DataFrame:
    """Of each source the documents, in seeded order, whose running total stays within ``rest`` tokens.

    The order is cut into slices. Sums of slices show in which one the budget
    ends; only that slice's rows are ranked, so a huge source is never sorted
    in one task.
    """
    order = F.xxhash64(F.lit(seed), F.col("whole"), F.col("doc_id"))
    rows = rows.withColumns({"order": order, "slice": F.pmod(order, F.lit(SLICES)).cast("int")})
    slices = rows.groupBy(*LEVELS, "slice").agg(F.sum("n_tokens").alias("n"), F.first("rest").alias("rest"))
    upto = Window.partitionBy(*LEVELS).orderBy("slice")
    ends = slices.withColumn("upto", F.sum("n").over(upto)).filter("upto > rest").groupBy(*LEVELS).agg(
        F.min(F.struct("slice", (F.col("upto") - F.col("n")).alias("before"))).alias("cut"))
    cuts = F.broadcast(ends.select(*[F.col(c).alias(f"_{c}") for c in LEVELS], "cut"))  # a row for each source
    found = rows.join(cuts, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LEVELS], "left")
    running = F.sum("n_tokens").over(Window.partitionBy(*LEVELS).orderBy("order", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    whole = found.filter("cut IS NULL OR slice < cut.slice")
    partly = found.filter("slice = cut.slice").withColumn("upto", running + F.col("cut.before")).filter("upto <= rest")
    return whole.unionByName(partly.drop("upto")).withColumnRenamed("whole", "epoch")


def mix_documents(docs: DataFrame, share: float = 0.8) -> DataFrame:
    """``docs`` cut down to the mixture, each document at most once, all columns kept."""
    return keep_rows(docs, lambda rows: mix_sources(rows, share, epochs=1))
