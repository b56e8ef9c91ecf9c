"""Exact duplicates by progressive refinement.

Texts are grouped by length, then by a hash of their first characters and
only then by a hash of the whole text; whole texts are hashed only in
groups that still hold several documents. Everything is a DataFrame
expression, counts are aggregated before they are shuffled, and every join
splits its keys over several tasks, as one length or one text may hold a
large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.llm.text import ascii_lower
from lendmart.operators.skew import join_one_per_key
from lendmart.sources import storage

PREFIX_CHARS = 64
#: Tasks that the rows of one length or text are dealt to.
SALTS = 16


def _repeated(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*keys)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest_all: bool = False
) -> DataFrame:
    """Find documents with equal texts; the one with the largest id of each group stays.

    Texts are equal when they are identical after lower-casing A-Z; NULL
    counts as the empty text, and empty texts are equal to each other.
    Returns one row per row of ``docs``: ``id_col``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` (of the lower-cased text).
    The digest is NULL for texts ruled out before their whole text was
    needed, unless ``digest_all`` asks for it. Rows that repeat an id are
    copies under one id and share its fate; a row without an id is kept
    only if no equal text has an id. Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        text.alias("text"),
        F.octet_length(text).alias("size"),
        F.xxhash64(ascii_lower(F.substring(text, 1, PREFIX_CHARS))).alias("head"),
    )
    keys = rows.select("size", "head", "id")
    heads = _repeated(join_one_per_key(keys, _repeated(keys, "size"), "size", SALTS), "size", "head")
    candidate = heads.select(F.struct("size", "head").alias("key"), F.lit(True).alias("candidate"))
    candidates = join_one_per_key(rows.withColumn("key", F.struct("size", "head")), candidate, "key", SALTS, "left")
    digest = F.sha2(ascii_lower(F.col("text")), 256)
    needed = F.lit(True) if digest_all else F.col("candidate")
    # Narrow rows from here on: kept once, as both the groups and their members read them.
    hashed = storage.checkpointed(
        candidates.select("id", "candidate", F.when(needed, digest).alias("digest"))
    )
    groups = (
        hashed.where("candidate")
        .groupBy("digest")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") > 1)
    )
    grouped = F.col("group_size").isNotNull()
    keep_id = F.when(grouped, F.col("keep_id")).otherwise(F.col("id"))
    return join_one_per_key(hashed, groups, "digest", SALTS, "left").select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
