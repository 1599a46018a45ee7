"""Replaced tables, keyed merges, and an SQL table whose rows are replaced."""

import os

import pytest
from pyspark.sql import functions as F

from playlens.operators.catalog import pick_per_key
from playlens.plans import catalog
from playlens.sinks import versions


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_readers_see_the_newest_complete_version(spark, scratch_dir):
    table = f"{scratch_dir}/t"
    assert versions.read_newest(spark, table, "id BIGINT").count() == 0
    versions.replace_table(spark.range(3), table)
    versions.replace_table(spark.range(5, 7), table)
    assert _rows(versions.read_newest(spark, table, "id BIGINT")) == [(5,), (6,)]

    def half(df, path):
        df.write.parquet(path)
        os.remove(f"{path}/_SUCCESS")
        raise OSError("made up: the writer is lost halfway")

    with pytest.raises(OSError, match="halfway"):
        versions.replace_table(spark.range(9), table, half)
    assert _rows(versions.read_newest(spark, table, "id BIGINT")) == [(5,), (6,)]
    versions.replace_table(spark.range(1), table)
    assert _rows(versions.read_newest(spark, table, "id BIGINT")) == [(0,)]


def test_a_version_written_again_replaces_itself_only(spark, scratch_dir):
    table = f"{scratch_dir}/t"
    for number, rows in ((3, 1), (4, 2), (3, 5)):
        versions.replace_table(spark.range(rows), table, number=number)
    assert versions.read_newest(spark, table, "id BIGINT").count() == 2
    assert versions.read_newest(spark, table, "id BIGINT", before=4).count() == 5


def test_export_replaces_the_last_one(spark, sf0001, data_root, scratch_dir):
    target = f"{scratch_dir}/export"
    first = _rows(catalog.ranking_export(spark, sf0001, target))
    second = _rows(catalog.ranking_export(spark, f"{data_root}/odd", target))
    assert first != second
    path = versions.newest_version(spark, target)
    assert len(_rows(spark.read.csv(path))) == len(second)


def test_merge_rewrites_only_touched_buckets(spark, scratch_dir):
    table = f"{scratch_dir}/t"

    def newer(old, new):
        return pick_per_key(old.unionByName(new), "k", ["v"], last=True)

    rows = spark.range(200).select(F.col("id").alias("k"), F.lit(1).alias("v"))
    assert versions.merge_by_key(rows, table, ["k"], newer, buckets=8).count() == 200

    def paths():
        return dict(versions.read_newest(spark, table, "bucket INT, path STRING").collect())

    before = paths()
    merged = versions.merge_by_key(spark.createDataFrame([(7, 2), (7, 3)], rows.schema), table, ["k"], newer)
    assert len(before) == 8 and sum(path != before[bucket] for bucket, path in paths().items()) == 1
    assert _rows(merged) == [(k, 3 if k == 7 else 1) for k in range(200)]
    # Applied again nothing changes, and a merge may remove rows.
    assert _rows(versions.merge_by_key(spark.createDataFrame([(7, 2)], rows.schema), table, ["k"], newer)) == _rows(merged)
    gone = versions.merge_by_key(rows, table, ["k"], lambda old, new: old.filter("k = 7"))
    assert _rows(gone) == [(7, 3)]
