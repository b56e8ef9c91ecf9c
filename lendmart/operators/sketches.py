"""Mergeable sketches: a few kilobytes per month from which approximate answers over any months come.

Sketches are built once per month and stored. Distinct customers, frequent customers and
quantiles of any range are then answered by merging the range's sketches, without
the rows behind them. All keep their error whatever the number of rows or months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart import presets

#: HyperLogLog with 2^14 registers: a standard error below 1 %.
_REGISTERS = 14
#: Customers that the frequent-items sketch tracks; counts are off by at most 0.03 % of all rows.
_TRACKED = 10_000
#: KLL of this size misses a value's rank by about 0.3 % of the rows.
_KLL = 1000

#: Aggregates that count and sketch the values of a column ``v``; NULLs are left out.
VALUE_SKETCH = ("count(v) AS n", f"kll_sketch_agg_double(v, {_KLL}) AS sketch")


def customer_sketches(rows: DataFrame, keys: Sequence[str] = (presets.SNAPSHOT_COL,)) -> DataFrame:
    """Per ``keys``: how many ``rows``, and sketches of the distinct and of the frequent ``customers``."""
    customer = f"`{presets.CUSTOMER_COL}`"
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.expr(f"hll_sketch_agg({customer}, {_REGISTERS})").alias("distinct_customers"),
        F.expr(f"approx_top_k_accumulate({customer}, {_TRACKED}) FILTER (WHERE {customer} IS NOT NULL)").alias("frequent_customers"),
    )


def distinct_customers(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys``: ``rows``, and about how many distinct ``customers`` they have."""
    return sketches.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), F.hll_sketch_estimate(F.hll_union_agg("distinct_customers")).alias("customers")
    )


def frequent_customers(sketches: DataFrame, min_share: float) -> DataFrame:
    """Customers with at least ``min_share`` of the rows behind all ``sketches``: about how many rows each, and their share."""
    most = int(2 / min_share)
    merged = sketches.agg(
        F.sum("rows").alias("total"), F.expr(f"approx_top_k_estimate(approx_top_k_combine(frequent_customers, {_TRACKED}), {most})").alias("found")
    )
    found = merged.select("total", F.inline("found").alias(presets.CUSTOMER_COL, "rows_estimate"))
    share = F.col("rows_estimate") / F.col("total")
    return found.select(presets.CUSTOMER_COL, "rows_estimate", share.alias("share_estimate")).where(F.col("share_estimate") >= min_share)


def value_sketches(rows: DataFrame, value: Column, keys: Sequence[str] = (presets.SNAPSHOT_COL,)) -> DataFrame:
    """Per ``keys``: how many values (``n``) there are, and a ``sketch`` of their distribution."""
    valued = rows.select(*keys, value.cast("double").alias("v"))
    return valued.groupBy(*keys).agg(*map(F.expr, VALUE_SKETCH))


def quantiles(sketches: DataFrame, keys: Sequence[str], shares: Sequence[float]) -> DataFrame:
    """Per ``keys``: ``n``, and for each of ``shares`` a value near that rank in ``q``; NULL without values."""
    merged = sketches.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.expr("kll_merge_agg_double(sketch) FILTER (WHERE n > 0)").alias("sketch")
    )
    wanted = F.array(*map(F.lit, shares))
    return merged.select(*keys, "n", F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", wanted)).alias("q"))
