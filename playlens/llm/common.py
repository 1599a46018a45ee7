"""Shared steps of the text operators: whole texts as bytes, stored intermediate tables, skewed joins."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.session import run_dir

HOT_ROWS = 10_000
HOT_GROUPS = 1_000
HOT_PARTS = 64
ROW_KEY = "_row_key"


def id_type(docs: DataFrame) -> str:
    """The SQL type of ``doc_id``."""
    return docs.schema["doc_id"].dataType.simpleString()


def text_bytes(docs: DataFrame) -> DataFrame:
    """``(doc_id, text)`` with the whole text as UTF-8 bytes; null texts are empty."""
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))


def map_texts(docs: DataFrame, columns: str, each: Callable[[], Callable[[bytes], tuple]]) -> DataFrame:
    """One row ``(doc_id, *columns)`` per document from a function of its text bytes.

    ``each`` runs once per task and returns that function, so a task can keep
    caches or a loaded model. Only one Arrow batch of texts is in memory.
    """
    schema = f"doc_id {id_type(docs)}, {columns}"
    arrow = _arrow_types(docs.sparkSession, columns)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text = each()
        for batch in batches:
            rows = [of_text(value.as_py()) for value in batch.column(1)]
            values = zip(*rows, strict=True) if rows else ([] for _ in arrow)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(v, kind) for v, (_, kind) in zip(values, arrow, strict=True))],
                ["doc_id", *(name for name, _ in arrow)])

    return text_bytes(docs).mapInArrow(run, schema)


def _arrow_types(spark, columns: str) -> list[tuple[str, pa.DataType]]:
    from pyspark.sql.pandas.types import to_arrow_type

    schema = spark.createDataFrame([], columns).schema
    return [(field.name, to_arrow_type(field.dataType)) for field in schema]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    Later steps start from the stored rows: nothing is computed twice, and a
    lost executor costs no recomputation of the steps before.
    """
    path = f"{run_dir(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Left join of ``rows`` with one row per ``key``, also where one key holds most of the rows.

    ``size`` is the column of ``groups`` with the number of rows per key. The
    largest keys (at most ``HOT_GROUPS``, so their broadcast is bounded) are
    spread over ``HOT_PARTS`` parts each; every other key has few rows.
    """
    hot = F.broadcast(groups.filter(F.col(size) >= HOT_ROWS).orderBy(F.desc(size), key).limit(HOT_GROUPS)
                      .select(key, F.lit(HOT_PARTS).alias("_parts")))
    part = F.pmod(F.xxhash64(*[c for c in rows.columns if c != key]), F.coalesce("_parts", F.lit(1)))
    parts = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
    left = rows.join(hot, key, "left").withColumn("_part", part.cast("int")).drop("_parts")
    right = groups.join(hot, key, "left").withColumn("_part", parts).drop("_parts")
    return left.join(right, [key, "_part"], "left").drop("_part")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of its own for every row, whatever its ``doc_id``; keys hold once the rows are stored."""
    return docs.withColumn(ROW_KEY, F.monotonically_increasing_id())


def keep_rows(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``choose`` returns, once for each time it returns them; all columns stay.

    ``choose`` gets the rows with unique ids: pairs of ``doc_id`` and row key,
    which sort as ``doc_id`` does, null first. So rows with a null or repeated
    id are judged each for itself. Rows without stored keys are stored with
    new ones.
    """
    rows = docs if ROW_KEY in docs.columns else stored(with_row_keys(docs), "documents")
    chosen = choose(rows.withColumn("doc_id", F.struct("doc_id", ROW_KEY))).select(F.col("doc_id")[ROW_KEY].alias(ROW_KEY))
    return rows.join(chosen.hint("merge"), ROW_KEY).select(docs.columns)
