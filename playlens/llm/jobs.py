"""Named jobs over the stored ``documents`` table: each takes ``(spark, base_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.llm import (byte_pairs, divergence, exact_copies, filter_audit, languages, minhash, mixing, repeated_bytes,
                          repeated_words, simhash, sketches, suffix_tree)
from playlens.llm import private_data as private
from playlens.sources.tables import read_table


def simhash_near_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_copy_report(read_table(spark, base, "documents"))


def exact_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the copy that stays for it and the size of its group."""
    return exact_copies.copy_report(read_table(spark, base, "documents"))


def byte_pair_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return byte_pairs.token_digests(read_table(spark, base, "documents"))


def private_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data found in every document: counts by kind and all spans."""
    return private.private_data_report(read_table(spark, base, "documents"))


def language_id(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    return languages.language_report(read_table(spark, base, "documents"))


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """The documents of a mixture that weighs languages, and sources within each, equally."""
    return mixing.mix_sources(read_table(spark, base, "documents"))


def fingerprint_edits(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint, and how alike it is to an edited copy's and to the next document's."""
    return sketches.edit_report(read_table(spark, base, "documents"))


def suffix_tree_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's log probability under a suffix tree and under unigram counts, learned from four fifths of them."""
    return suffix_tree.score_report(read_table(spark, base, "documents"))


def repeated_word_runs(spark: SparkSession, base: str) -> DataFrame:
    """What remains of every document without runs of 20 words that repeat earlier text."""
    return repeated_words.repeated_words_report(read_table(spark, base, "documents"))


def repeated_byte_strings(spark: SparkSession, base: str) -> DataFrame:
    """What remains of every document without strings of 200 bytes that occur more than once."""
    return repeated_bytes.repeated_bytes_report(read_table(spark, base, "documents"))


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What each of five quality filters removes in every order, for each language."""
    return filter_audit.filter_report(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that each one overuses."""
    return divergence.divergence_report(read_table(spark, base, "documents"))


def shingle_near_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Every document's number of shingles and its group of near-duplicates by shared shingles."""
    return minhash.near_copy_report(read_table(spark, base, "documents"))
