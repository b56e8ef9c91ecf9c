"""Order-free digests of a feed's months, to tell which months a new delivery changes.

A month's digest adds up a hash per row, so it depends on the rows and how
often each occurs, not on their order or on the files they lie in.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lendmart import presets
from lendmart.operators.snapshots import dates_filter

#: Rows of a month and the sum of their hashes.
Digest = tuple[int, str]


def row_hash(columns: Sequence[str]) -> Column:
    """A hash of a row's values and the names of their columns.

    Hashes pass over NULLs: a column that is NULL in every row changes nothing, nor does the order of columns.
    """
    named = [(F.when(F.col(f"`{c}`").isNotNull(), F.lit(c)), F.col(f"`{c}`")) for c in sorted(columns)]
    return F.xxhash64(*[part for pair in named for part in pair])


def month_digests(df: DataFrame, months: Sequence[dt.date], date_col: str = presets.SNAPSHOT_COL) -> dict[dt.date, Digest]:
    """The digest of each of ``months`` that has rows in ``df``."""
    hashed = dates_filter(df, months, date_col).select(date_col, row_hash(df.columns).alias("_hash"))
    # The sum may exceed 64 bits: the upper and lower halves of the hashes are added up apart.
    halves = F.sum(F.shiftright("_hash", 32)), F.sum(F.col("_hash").bitwiseAND(F.lit(0xFFFFFFFF)))
    found = hashed.groupBy(date_col).agg(F.count(F.lit(1)), *halves).collect()  # one row per month
    return {month: (int(n), str((upper << 32) + lower)) for month, n, upper, lower in found}


def observe_digests(df: DataFrame, months: Sequence[dt.date], date_col: str = presets.SNAPSHOT_COL) -> tuple[DataFrame, Observation]:
    """``df``, whose next action also gathers the digests of ``months`` (see :func:`observed_digests`).

    For rows that can't be read again; where they can, :func:`month_digests` is much faster.
    """
    obs = Observation(f"digests-{id(df)}")
    metrics = []
    for month in months:
        dated = F.col(date_col) == F.lit(month)
        metrics += [F.count_if(dated).alias(f"n {month}"), F.sum(F.when(dated, F.col("_hash"))).alias(f"sum {month}")]
    hashed = df.withColumn("_hash", row_hash(df.columns).cast("decimal(20,0)"))
    return hashed.observe(obs, F.count(F.lit(1)).alias("all"), *metrics).drop("_hash"), obs


def observed_digests(metrics: dict, months: Sequence[dt.date]) -> dict[dt.date, Digest]:
    """The digests among the metrics of a finished action.

    Tasks repeated after a lost executor may count twice; such a month looks changed to the next comparison, never unchanged.
    """
    return {m: (int(metrics[f"n {m}"]), str(metrics[f"sum {m}"])) for m in months if metrics.get(f"n {m}")}
