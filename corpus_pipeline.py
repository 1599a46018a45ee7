"""The corpus pipeline: from raw documents to the tokens of a clean, balanced training mixture.

Each stage takes ``(spark, docs, base_dir)`` and works on all that the stage
before it kept. ``run`` stores every stage's result as Parquet in the shared
folder and reads it back as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.llm import byte_pairs, exact_copies, languages, mixing, simhash
from playlens.llm.common import stored, with_row_keys
from playlens.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with a clear language, each row with a key by which the next stages keep or drop it."""
    return languages.drop_unclear_languages(with_row_keys(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents of a mixture that weighs languages and sources equally."""
    return mixing.mix_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The token ids of every remaining document, with the text decoded from them.

    The ids are stored in between, so that a task needs one Python worker at a time, not one for each step.
    """
    tokens = byte_pairs.decode_ids(stored(byte_pairs.encode_texts(docs), "token_ids"))
    return tokens.withColumn("text", tokens["text"].cast("string"))


STAGES = [
    ("identify languages", identify_languages),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("encode tokens", encode_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the stored ``documents`` table."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "_"))
    return docs
