"""Readers for message topics, sockets, document exports and SQL tables.

The jobs in this package read stored Parquet tables or landed files; these
builders give the same jobs their live inputs. Each returns a DataFrame with
one ``value`` text column (plus the source's own metadata), which the feed
parsers accept unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.sinks.files import read_csv, read_lines

__all__ = ["kafka_stream", "socket_stream", "read_documents", "file_stream", "read_csv", "read_lines",
           "read_edge_list_file", "read_label_file"]


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                 max_offsets: int | None = None) -> DataFrame:
    """Records of one topic as text ``value`` with their ``offset`` as ``seq``.

    Needs the Spark Kafka connector on the classpath. ``max_offsets`` bounds
    how many records one micro-batch takes.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting))
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets))
    raw = reader.load()
    return raw.select(F.col("offset").alias("seq"), F.col("timestamp").alias("received_at"),
                      F.col("value").cast("string").alias("value"))


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket. Not replayable: use for demonstrations only."""
    return (spark.readStream.format("socket").option("host", host).option("port", str(port))
            .option("includeTimestamp", "true").load()
            .select(F.col("timestamp").alias("received_at"), "value"))


def file_stream(spark: SparkSession, folder: str, fmt: str = "text", schema: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """Every file that lands in ``folder`` (text lines, or Parquet/JSON with ``schema``)."""
    reader = spark.readStream.format(fmt)
    if schema:
        reader = reader.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(folder)


def read_documents(spark: SparkSession, path: str, schema: str | None = None, multiline: bool = False) -> DataFrame:
    """A document collection exported as JSON (one document per line, or whole files
    with ``multiline``); nested fields become structs, arrays and maps."""
    reader = spark.read.option("multiLine", str(multiline).lower())
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines with a ``line_no`` that follows read order (unique, not dense)."""
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_no"), "value")


def read_edge_list_file(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Edges ``(line_no, src, dst)`` and the vertex set (attribute 1) of a white-space
    separated edge-list text file; rejected lines are left out."""
    from playlens.operators.graph import vertices_of
    from playlens.sources.feeds import accepted, parse_edge_lines

    edges = accepted(parse_edge_lines(_numbered_lines(spark, path)))
    return edges, vertices_of(edges)


def read_label_file(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, id, name)`` labels of a comma-separated label text file."""
    from playlens.sources.feeds import accepted, parse_label_lines

    return accepted(parse_label_lines(_numbered_lines(spark, path)))
