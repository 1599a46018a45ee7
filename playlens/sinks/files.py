"""File-based sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """A Parquet table, optionally partitioned; fails if the folder exists unless ``mode`` says otherwise."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False, header: bool = False,
              mode: str = "errorifexists") -> None:
    """CSV export; ``single_file`` funnels the rows through one task, which
    keeps a sorted order. Use it only for report-sized tables. NULL is an
    empty field and empty text is a quoted one, so that they stay apart."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode).option("header", str(header).lower()).option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def write_text(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One line per row from a single string column."""
    lines.write.mode(mode).text(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """A document collection: one JSON document per row."""
    df.write.mode(mode).json(path)


def preview(df: DataFrame, n: int = 20, truncate: bool = True):
    """Print the first rows of a table, or start a console sink for a stream."""
    if df.isStreaming:
        return df.writeStream.format("console").option("numRows", str(n)).option("truncate", str(truncate).lower()).start()
    df.show(n, truncate=truncate)
    return None


def read_csv(spark: SparkSession, path: str, schema: str | None = None, header: bool = True) -> DataFrame:
    """CSV as ``write_csv`` writes it; types from ``schema`` when given, else inferred (opt-in)."""
    # The reader puts this text in the place of empty fields and then turns it into NULL; no stored text equals it.
    mark = uuid.uuid4().hex
    reader = (spark.read.option("header", str(header).lower()).option("nullValue", mark).option("emptyValue", "").option("multiLine", "true")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, in a ``value`` column."""
    return spark.read.text(path)


def upsert_by_key(table: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``table`` whose key is not updated, plus the updates.

    ``updates`` must hold at most one row per key; the result replaces any
    older row with the same key. Applying the same updates twice gives the
    same table.
    """
    return table.join(updates.select(*keys), keys, "left_anti").unionByName(updates)



def append_documents(docs: DataFrame, target: str, key: str, schema: str) -> None:
    """Append documents to a JSON collection, skipping keys already stored there.

    The new rows are checkpointed before the write, so the write never reads
    the folder it appends to. Appending the same documents twice stores them once.
    """
    spark = docs.sparkSession
    try:
        stored = spark.read.schema(schema).json(target).select(key)
        stored.limit(1).collect()
    except Exception as err:  # the collection does not exist yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        stored = None
    new = docs if stored is None else docs.join(stored, key, "left_anti").checkpoint(eager=True)
    new.write.mode("append").json(target)
