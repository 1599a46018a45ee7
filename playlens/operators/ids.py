"""Dense integer ids in a given order, without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.session import ensure_checkpoint_dir


def dense_ids(rows: DataFrame, order_cols: list[str], id_col: str, partitions: int | None = None) -> DataFrame:
    """Number the rows 1..n in the order of ``order_cols`` (unique per row).

    The rows are range-partitioned on the order, numbered inside each
    partition, and shifted by the sizes of the partitions before them. Only
    one count per partition reaches the driver, so the key set can be of any
    size. The range-partitioned rows are checkpointed first, so the counts and
    the numbering see the same partitions even if a task is retried.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    # Without an explicit count, AQE may merge adjacent small ranges; the order is kept.
    ranged = rows.repartitionByRange(partitions, *order_cols) if partitions else rows.repartitionByRange(*order_cols)
    ranged = (
        ranged
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    counts = dict(ranged.groupBy("_part").count().collect())
    offsets, total = [], 0
    for part in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(part, 0)
    if not offsets:
        return ranged.drop("_part", "_local").withColumn(id_col, F.lit(None).cast("bigint"))
    offset = F.array(*[F.lit(o).cast("bigint") for o in offsets])[F.col("_part")]
    return ranged.withColumn(id_col, offset + F.col("_local") + 1).drop("_part", "_local")


def extend_ids(known: DataFrame, names: DataFrame, key: str, order_col: str, id_col: str) -> DataFrame:
    """``known(key, id_col)`` with ids for further ``names(key, order_col)``, numbered on in their order.

    A name never changes its id, so models fitted on earlier ids stay valid
    when the dictionary grows.
    """
    last = known.agg(F.max(id_col)).first()[0] or 0
    new = dense_ids(names.join(known, key, "left_anti"), [order_col], id_col)
    return known.select(key, id_col).unionByName(
        new.select(key, (F.col(id_col) + last).cast(known.schema[id_col].dataType).alias(id_col)))


def kth_smallest(rows: DataFrame, column: str, k: int, buckets: int = 4096, small: int = 100_000):
    """The exact ``k``-th smallest value (1-based) of an integer column, or None
    when there are fewer than ``k`` non-null values.

    Narrows a value range with histograms: each pass counts the values of the
    current range in ``buckets`` equal-width buckets (a partially aggregated
    count; only the bucket counts reach the driver), keeps the bucket that
    holds the k-th value, and repeats inside it. Each pass is a scan filtered
    on the column's range, which Parquet statistics can skip row groups for.
    Once the range holds at most ``small`` values they are sorted directly; once
    it spans at most ``buckets`` distinct values each value is counted, so heavy
    duplicates never reach a sort.
    """
    values = rows.select(F.col(column).alias("v")).filter(F.col("v").isNotNull())
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()[0]
    if stats["n"] < k or k < 1:
        return None
    lo, hi, rank = stats["lo"], stats["hi"], k
    while True:
        in_range = values.filter((F.col("v") >= lo) & (F.col("v") <= hi))
        span = hi - lo + 1
        if span <= buckets:
            # Few distinct values left: count each one (however many rows repeat it).
            width, bucket = 1, (F.col("v") - lo).alias("b")
        else:
            if in_range.count() <= small:
                return in_range.orderBy("v").limit(rank).agg(F.max("v").alias("m")).collect()[0]["m"]
            width = -(-span // buckets)
            bucket = ((F.col("v") - lo) / width).cast("bigint").alias("b")
        for row in sorted(in_range.groupBy(bucket).count().collect()):
            if rank <= row["count"]:
                if width == 1:
                    return lo + row["b"]
                lo, hi = lo + row["b"] * width, min(hi, lo + (row["b"] + 1) * width - 1)
                break
            rank -= row["count"]
