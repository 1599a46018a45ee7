"""Catalog documents assembled from extracted listings, game pages and review charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators.catalog import pick_per_key

LISTING_COLUMNS = ["url", "page", "name", "href", "date", "img_src", "review_summary", "original_price", "price"]


def assemble_catalog(listings: DataFrame, details: DataFrame, charts: DataFrame) -> DataFrame:
    """Attach each listing's latest game detail and review chart as a catalog document.

    ``/bundle/`` and ``/sub/`` links become ``bundle``; a listing without a
    fetched detail is ``failed`` with an empty detail. The detail is a JSON
    object with ``user_reviews``, ``user_tags``, ``support_tags`` and
    ``reviewsChart`` (the chart object, or ``""`` when none was fetched).
    """
    latest_details = pick_per_key(details, "app_id", ["fetched_at", "url"], last=True).select(
        "app_id", "user_reviews", "user_tags", "support_tags")
    latest_charts = pick_per_key(charts, "app_id", ["fetched_at", "body"], last=True).select(
        "app_id", "results_json")
    app = F.regexp_extract("href", r"/app/([^/?#]*)", 1)
    joined = (listings.withColumn("app_id", F.when(app != "", app))
              .join(latest_details, "app_id", "left").join(latest_charts, "app_id", "left"))
    is_bundle = F.col("href").contains("/bundle/") | F.col("href").contains("/sub/")
    has_detail = F.col("user_tags").isNotNull()
    document = F.concat(F.expr("substring(to_json(struct(user_reviews, user_tags, support_tags)), 1, "
                               "length(to_json(struct(user_reviews, user_tags, support_tags))) - 1)"),
                        F.lit(',"reviewsChart":'), F.coalesce(F.col("results_json"), F.lit('""')), F.lit("}"))
    status = F.when(is_bundle, "bundle").when(has_detail, "ok").otherwise("failed")
    detail = F.when(is_bundle, "bundle").when(has_detail, document).otherwise("")
    return joined.withColumn("status", status).withColumn("game_detail", detail)


def latest_histograms(charts: DataFrame) -> DataFrame:
    """One current histogram per app: the latest fetch, ties by body."""
    latest = pick_per_key(charts, "app_id", ["fetched_at", "body"], last=True)
    return latest.select("app_id", "fetched_at", "rollup_type",
                         F.when(F.col("rollups").isNull(), 0).otherwise(F.size("rollups")).cast("int").alias("buckets"),
                         F.md5("body").alias("version"))


def merge_histograms(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Keyed merge: per app the newer of the stored row and the update (ties by body version).

    Applying the same updates again leaves the table unchanged.
    """
    both = table.unionByName(updates)
    return pick_per_key(both, "app_id", ["fetched_at", "version"], last=True)
