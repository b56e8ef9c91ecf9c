"""A join that spreads every key over several tasks.

A join of many rows with a table holding one row per key sends every row
of a key to one task. When a key holds a large share of the rows (a shared
identity number, the root of a large component) that task does most of the
work. ``join_one_per_key`` adds a salt to the key: rows draw one of
``salts`` values from their own content and the per-key side is repeated
once per salt, or once per salt in use. The plan is the same for every input size and key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 8


def join_one_per_key(rows: DataFrame, per_key: DataFrame, key: str, salts: int = SALTS, how: str = "inner", wide: bool = False) -> DataFrame:
    """Join (inner or left) of ``rows`` with ``per_key`` (one row per ``key``), each key split ``salts`` ways.

    The salt is computed from the row's columns, so a repeated task gives
    the same rows. Rows with a NULL key match nothing.

    ``wide`` suits a ``per_key`` with many columns: it is repeated only for the salts that the key's rows drew, once for most
    keys, not ``salts`` times. ``rows`` are worked out twice for it.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).cast("int"))
    if wide:
        repeated = per_key.join(salted.select(key, "_salt").distinct(), key)
    else:
        repeated = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(repeated, [key, "_salt"], how).drop("_salt")
