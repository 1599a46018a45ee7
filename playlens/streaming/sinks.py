"""Replay-safe micro-batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id=<id>`` of a Parquet table.

    Only that partition is replaced (dynamic overwrite), so writing the same
    batch again leaves one copy. Errors propagate and stop the query.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy("batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All stored micro-batch partitions of a table (empty when none were written)."""
    try:
        return spark.read.schema(f"{schema}, batch_id BIGINT").parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], f"{schema}, batch_id BIGINT")
        raise


def latest_batch(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows of the newest stored batch (optionally the newest before ``before``)."""
    rows = read_batches(spark, path, schema)
    if before is not None:
        rows = rows.filter(F.col("batch_id") < before)
    newest = rows.agg(F.max("batch_id").alias("m")).collect()[0]["m"]
    if newest is None:
        return spark.createDataFrame([], schema)
    return rows.filter(F.col("batch_id") == newest).drop("batch_id")
