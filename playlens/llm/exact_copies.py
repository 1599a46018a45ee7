"""Documents with equal texts: filters screen new digests, exact buckets and bytes decide."""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.common import attach_groups, keep_rows, map_texts, stored
from playlens.llm.fuse_filters import BUCKET_ROWS, screen, snapshot_filters


def text_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest)``: SHA-256 of each whole text after lower-casing A-Z; null texts count as empty."""
    return map_texts(docs, "digest binary", lambda: lambda text: (hashlib.sha256(text.lower()).digest(),))


def _groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("last"))


def _merge(snapshot: DataFrame, incoming: DataFrame, rows: int) -> DataFrame:
    """Groups of both: only incoming digests that pass the snapshot's filters are joined with its exact buckets."""
    buckets = max(1, -(-rows // BUCKET_ROWS))
    # Stored, as both branches below read it.
    screened = stored(incoming.join(screen(incoming, snapshot_filters(snapshot, buckets), buckets), "digest"), "screened")
    old = snapshot.select("digest", F.col("n").alias("n_old"), F.col("last").alias("last_old"))
    joined = screened.filter("maybe").join(old, "digest", "full").select(
        "digest", (F.coalesce("n", F.lit(0)) + F.coalesce("n_old", F.lit(0))).alias("n"),
        F.greatest("last", "last_old").alias("last"))
    return screened.filter("NOT maybe").select("digest", "n", "last").unionByName(joined)


def _same_bytes(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """``(digest, texts)``: how many different texts stand behind each digest of ``copies``.

    Texts are found by ``doc_id``, which spreads a large group of copies
    evenly, and each task reduces its copies to one before the next shuffle.
    """
    upper = string.ascii_uppercase
    text = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), upper, upper.lower()).alias("text")
    # Joined by shuffle at every size: the number of copies grows with the input.
    ids = copies.select(F.col("doc_id").alias("_id")).distinct().hint("merge")
    found = docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi").select(text)
    return found.distinct().groupBy(F.unhex(F.sha2("text", 256)).alias("digest")).agg(F.count(F.lit(1)).alias("texts"))


def find_copies(docs: DataFrame, in_snapshot: Column | None = None) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, digest)``, one row per row of ``docs``.

    Texts are equal when identical after lower-casing A-Z only; null counts as
    empty. The largest ``doc_id`` of a group stays. Rows for which
    ``in_snapshot`` holds (by default every second id by hash) are the
    immutable snapshot, the others the incoming batch: its own duplicates are
    grouped first, then its distinct digests are screened. Rows that repeat a
    ``doc_id`` and a text get equal results. Two different texts with one
    digest would stop the job instead of being merged.
    """
    old = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0 if in_snapshot is None else in_snapshot
    old_ids = docs.select("doc_id", old.alias("old"))
    if in_snapshot is None:
        digests = stored(text_digests(docs).withColumn("old", old), "digests")
    else:
        digests = stored(text_digests(docs).join(old_ids.dropDuplicates(["doc_id"]), "doc_id", "left")
                         .fillna(False, ["old"]), "digests")
    snapshot, incoming = _groups(digests.filter("old")), _groups(digests.filter("NOT old"))
    groups = stored(_merge(snapshot, incoming, digests.count()), "groups")
    rows = stored(attach_groups(digests.select("doc_id", "digest"), groups, "digest", "n"), "rows")
    checked = F.when(F.col("texts") > 1, F.raise_error(F.lit("two texts share a digest")).cast("bigint")).otherwise(F.col("n"))
    texts = _same_bytes(docs, rows.filter("n > 1"))
    sizes = groups.filter("n > 1").join(texts, "digest", "left").select("digest", checked.alias("n"))
    return attach_groups(rows.select("doc_id", "digest", "last"), sizes, "digest", "n").select(
        "doc_id", F.col("last").alias("keep_id"), F.coalesce("n", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("last")).alias("kept"), "digest")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    return keep_rows(docs, lambda rows: find_copies(rows).filter("kept"))


def copy_report(docs: DataFrame) -> DataFrame:
    """Every document with the one that stays for it, the size of its group and its digest in hexadecimal."""
    return find_copies(docs).select("doc_id", "keep_id", "group_size", "kept",
                                    F.lower(F.hex("digest")).alias("text_sha256"))
