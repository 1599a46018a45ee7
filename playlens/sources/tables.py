"""Loading the stored input tables.

Each input is one Parquet table named after its content (``catalog_feed``,
``api_reviews`` and so on) inside a base folder that the caller passes in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_SCHEMA = "line_no BIGINT, received_at TIMESTAMP, value STRING"
ACTIVITY_SCHEMA = "seq BIGINT, received_at TIMESTAMP, value STRING"
EDGE_LINE_SCHEMA = "line_no BIGINT, value STRING"
CORPUS_SCHEMA = "line_no BIGINT, source STRING, value STRING"
PAGE_SCHEMA = "url STRING, fetched_at TIMESTAMP, html STRING"
RESPONSE_SCHEMA = "url STRING, fetched_at TIMESTAMP, body STRING"
API_REVIEW_SCHEMA = (
    "seq BIGINT, game STRUCT<id: STRING, name: STRING>, "
    "author STRUCT<user_id: STRING, num_games_owned: BIGINT, num_reviews: BIGINT, playtime_forever: BIGINT>, "
    "review STRING, voted_up BOOLEAN, votes_up BIGINT, votes_funny BIGINT, comment_count BIGINT, "
    "timestamp_created BIGINT"
)
SCRAPED_REVIEW_SCHEMA = (
    "seq BIGINT, game STRUCT<id: STRING, name: STRING>, user STRUCT<name: STRING, product_owns: STRING>, "
    "comment_count STRING, helpful_num STRING, funny_num STRING, title STRING, hours STRING, "
    "date_posted STRING, content STRING"
)

SCHEMAS = {
    "catalog_feed": FEED_SCHEMA,
    "comment_feed": FEED_SCHEMA,
    "click_feed": FEED_SCHEMA,
    "film_feed": FEED_SCHEMA,
    "activity_feed": ACTIVITY_SCHEMA,
    "follow_edges": EDGE_LINE_SCHEMA,
    "player_labels": EDGE_LINE_SCHEMA,
    "review_corpus": CORPUS_SCHEMA,
    "store_pages": PAGE_SCHEMA,
    "topseller_pages": PAGE_SCHEMA,
    "api_responses": RESPONSE_SCHEMA,
    "api_reviews": API_REVIEW_SCHEMA,
    "scraped_reviews": SCRAPED_REVIEW_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    """Where table ``name`` lives under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of part files, on any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def stream_table(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a stored table as a file stream.

    A table stored as a folder is read from that folder; otherwise the files
    in ``base`` whose names start with the table's are read. Files that land
    later in the same place are picked up as new micro-batches. ``max_files``
    caps files per micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if _is_folder(spark, table_path(base, name)):
        return reader.parquet(table_path(base, name))
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(base)
