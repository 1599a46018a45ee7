"""Tables that are replaced as a whole, or key by key, without deleting files.

A new version is written beside the older ones. Readers take the newest
complete one, so they never see a half-written table, and a failed write
changes nothing. Old versions can be removed by a retention job of the
storage once no reader uses them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.session import shared_dir
from playlens.sinks.files import write_parquet


def table_dir(spark: SparkSession, name: str) -> str:
    """The lasting folder of a result table in the shared folder, the same for every run."""
    return f"{shared_dir(spark).rstrip('/')}/playlens/tables/{name}"


def _versions(spark: SparkSession, table: str) -> list[tuple[int, str, bool]]:
    """Number, path and completeness of every version, oldest first."""
    place = spark._jvm.org.apache.hadoop.fs.Path(table)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    names = sorted(status.getPath().getName() for status in files.listStatus(place)) if files.exists(place) else []
    return [(int(name.split("-")[1]), f"{table}/{name}",
             files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{table}/{name}/_SUCCESS")))
            for name in names if name.startswith("version-")]


def replace_table(df: DataFrame, table: str, write: Callable[[DataFrame, str], None] = write_parquet,
                  number: int | None = None) -> str:
    """Write ``df`` as the newest version of ``table`` and return its path.

    ``write`` is any writer of a new folder. With ``number``, for example a
    micro-batch's id, writing the same number again replaces that version and
    leaves later ones newest.
    """
    if number is None:
        number = max((n for n, _, _ in _versions(df.sparkSession, table)), default=-1) + 1
    again = sum(n == number for n, _, _ in _versions(df.sparkSession, table))
    path = f"{table}/version-{number:019d}-{again:06d}-{uuid.uuid4().hex}"
    write(df, path)
    return path


def newest_version(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    """Path of the newest complete version, or of the newest with a number below ``before``; None if there is none."""
    return next((path for n, path, complete in reversed(_versions(spark, table))
                 if complete and (before is None or n < before)), None)


def version_number(path: str) -> int:
    """The number of the version at ``path``."""
    return int(path.rsplit("/", 1)[1].split("-")[1])


def read_newest(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows of the newest complete Parquet version; no rows if there is none."""
    path = newest_version(spark, table, before)
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)


def _bucket(keys: list[str], buckets: int):
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def read_keyed(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of a table that ``merge_by_key`` keeps."""
    parts = read_newest(spark, table, "bucket INT, path STRING").collect()
    paths = [row["path"] for row in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_by_key(updates: DataFrame, table: str, keys: list[str], merge: Callable[[DataFrame, DataFrame], DataFrame],
                 buckets: int = 64) -> DataFrame:
    """Merge ``updates`` into a table stored by key, and return the new table.

    Rows are dealt to ``buckets`` files' folders by their keys. ``merge`` gets
    the stored rows and the updates of the touched buckets and returns their
    new rows; all other buckets stay as they are. The new version is a list of
    the buckets' folders, so readers see all changes at once or none. The
    number of buckets is set by the first call.
    """
    spark, schema = updates.sparkSession, updates.schema
    stored = {row["bucket"]: row["path"] for row in read_newest(spark, table, "bucket INT, path STRING").collect()}
    buckets = len(stored) or buckets
    run = f"{table}/buckets/{uuid.uuid4().hex}"
    updates.withColumn("bucket", _bucket(keys, buckets)).write.partitionBy("bucket").parquet(f"{run}/updates")
    dealt = spark.read.schema(f"{_ddl(schema)}, bucket INT").parquet(f"{run}/updates")
    touched = {row["bucket"] for row in dealt.select("bucket").distinct().collect()} if stored else set(range(buckets))
    paths = [stored[bucket] for bucket in touched if bucket in stored]
    old = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    merged = merge(old, dealt.drop("bucket"))
    merged.withColumn("bucket", _bucket(keys, buckets)).repartition("bucket").write.partitionBy("bucket").parquet(f"{run}/merged")
    filled = {row["bucket"] for row in spark.read.schema("bucket INT").parquet(f"{run}/merged").distinct().collect()}
    empty = f"{run}/empty"
    if touched - filled:
        spark.createDataFrame([], schema).write.parquet(empty)
    stored |= {bucket: f"{run}/merged/bucket={bucket}" if bucket in filled else empty for bucket in touched}
    replace_table(spark.createDataFrame(sorted(stored.items()), "bucket INT, path STRING").coalesce(1), table)
    return read_keyed(spark, table, _ddl(schema))


def _ddl(schema) -> str:
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
