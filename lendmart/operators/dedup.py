"""Key de-duplication and latest-version selection.

Both are a single hash-partitioned aggregation on the key. The survivor is
chosen by ``max`` over a struct of the ordering columns followed by every
other column, which gives a deterministic, whole-row survivor (re-runs pick
the same copy) and keeps partial aggregation: a key repeated a million
times is reduced map-side before the shuffle, so a hot key costs one row
per task. NULL key values group together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _survivor(df: DataFrame, keys: Sequence[str], order_first: Sequence[str]) -> DataFrame:
    keys = list(keys)
    columns = df.columns
    rest = [c for c in columns if c not in keys]
    ordered = list(order_first) + [c for c in rest if c not in order_first]
    packed = F.expr(f"max(struct({', '.join(_q(c) for c in ordered)}))").alias("_row")
    picked = df.groupBy(*keys).agg(packed)
    return picked.selectExpr(*[_q(c) if c in keys else f"_row.{_q(c)} AS {_q(c)}" for c in columns])


def dedup_by_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[str] = ()) -> DataFrame:
    """One row per key; the survivor is the copy with the largest ``prefer`` values.

    Ties (and an empty ``prefer``) are broken by the remaining columns, so
    the result does not depend on input order.
    """
    return _survivor(df, keys, prefer)


def latest_version(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """The row with the latest ``version_col`` per key; NULL counts as earliest."""
    return _survivor(df, keys, [version_col])


def first_by_columns(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key: the copy that sorts first by ``columns``, compared in turn, ascending, NULL last."""
    order = [c for c in dict.fromkeys([*columns, *df.columns]) if c not in keys]
    fields = ", ".join(f"{_q(c)} IS NULL AS {_q('_no_' + c)}, {_q(c)}" for c in order)
    picked = df.groupBy(*keys).agg(F.expr(f"min(struct({fields}))").alias("_row"))
    return picked.selectExpr(*[_q(c) if c in keys else f"_row.{_q(c)} AS {_q(c)}" for c in df.columns])


def key_counts(df: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Rows and distinct keys per ``by`` group, NULL keys counting as one key."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy(*by).agg(
        F.sum("_n").cast("bigint").alias("rows_in"), F.count(F.lit(1)).cast("bigint").alias("rows_out")
    )
