"""Near-duplicates by SimHash fingerprints, linked through anchor points.

A fingerprint has 64 bits; a bit is set when more than half of a text's
word shingles hash to a value with that bit set. Documents link when their
fingerprints differ in at most ``max_bits`` bits.

Links are found by covering the space of fingerprints with anchors. The
code chosen is the densest one, every 64-bit value, whose covering radius
is 0: each fingerprint is replicated to all anchors within half of
``max_bits``, rounded up. Two fingerprints within ``max_bits`` share an
anchor midway between them, to which one of them is near: within half of
``max_bits``, rounded down. Whatever meets a near one at an anchor is within
``max_bits`` of it. So an anchor's members, of which there are never more
than the values of its ball, are linked to its smallest near one without
comparing pairs: a large family of near copies costs as much per fingerprint
as any other, and no link is lost. A ball has 65 values for up to 2 bits
and 2,081 for 3 or 4.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.llm.text import ascii_lower
from lendmart.operators.identity import connected_components
from lendmart.operators.skew import join_one_per_key
from lendmart.sources import storage

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
_BLOCK = 1 << 14


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a lower-cased text over its word shingles, repeats included; 0 for a text without words."""
    words = text.split()  # on the ASCII white space, as bytes
    if not words:
        return 0
    parts = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[b" ".join(words)]]
    shingles = map(b" ".join, zip(*parts))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    total, ones = len(parts[-1]), np.zeros(64, dtype=np.int64)
    for start in range(0, total, _BLOCK):
        block = np.fromiter(hashes, dtype="<u8", count=min(_BLOCK, total - start))
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id`` and ``print`` (the fingerprint as a signed long) of every row."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).cast("binary").alias("text"),
    )
    return rows.mapInArrow(score, "id long, print long")


def _masks(most: int) -> list[int]:
    """Every signed 64-bit value with at most ``most`` bits set."""
    values = [sum(1 << bit for bit in bits) for count in range(most + 1) for bits in combinations(range(64), count)]
    return [v - (1 << 64) if v >> 63 else v for v in values]


def anchor_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``u, v`` that connect distinct fingerprints (column ``print``) within ``max_bits`` of each other, 4 at most."""
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits is 0 to 4: the anchors of a fingerprint grow 30 times with every 2 bits")
    # Dealt by a hash of the fingerprint, as rows dealt by the fingerprint itself would be left in the few tasks they are in.
    spread = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64("print"))
    flipped = spread.select("print", F.explode(F.lit(_masks((max_bits + 1) // 2))).alias("mask"))
    near = F.when(F.bit_count("mask") <= max_bits // 2, F.col("print"))
    anchors = flipped.select("print", F.col("print").bitwiseXOR(F.col("mask")).alias("anchor"), near.alias("near"))
    met = anchors.groupBy("anchor").agg(F.min("near").alias("v"), F.collect_list("print").alias("members")).where(F.size("members") > 1)
    return met.select("v", F.explode("members").alias("u")).where("u <> v").select("u", "v")


def simhash_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Words are runs of characters other than ASCII white space, A-Z lower-cased. A text of
    fewer words than a shingle is one shingle; a text without words, NULL included, has
    fingerprint 0 and links like any other. Returns one row per row of ``docs``:
    ``id_col``, ``fingerprint`` (16 hex digits), ``component_id`` (smallest id reachable
    through links). Ids are whole numbers; rows that repeat an id are linked by their
    texts like other rows, and a row without an id belongs to its group but never names it.
    """
    prints = storage.checkpointed(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = prints.groupBy("print").agg(F.min("id").alias("least"))
    components = connected_components(anchor_links(distinct.select("print"), max_bits))
    # Fingerprints without links keep their own smallest document.
    grouped = distinct.join(components.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "least", F.coalesce("component", "print").alias("component")
    )
    names = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = join_one_per_key(grouped.select("print", "component"), names, "component").select("print", "component_id")
    return join_one_per_key(prints, named, "print").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
