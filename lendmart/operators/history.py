"""Customer histories as mergeable statistics.

For every customer and feature, the count, the mean and the squared deviation from it
say all about the months seen so far that the feature store needs. Two such
summaries merge by formula (Chan, Golub and LeVeque 1979), so a new month is added to the
stored summary without reading the months before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart import presets

_CUST = presets.CUSTOMER_COL


def summarize(rows: DataFrame, cols: Sequence[str] = presets.CLICK_COLS) -> DataFrame:
    """One row per customer, each of ``cols`` as ``struct<n, mean, m2>`` over all their rows; NULLs are skipped.

    Rows without a customer have no history. The rows, at most one per customer and month, are shuffled as they are:
    summaries of the few that a task has of a customer take more room.
    """
    stats = [f"struct(count(`{c}`) AS n, coalesce(avg(`{c}`), 0D) AS mean, coalesce(var_pop(`{c}`) * count(`{c}`), 0D) AS m2) AS `{c}`" for c in cols]
    return rows.where(F.col(_CUST).isNotNull()).repartition(F.col(_CUST)).groupBy(_CUST).agg(*map(F.expr, stats))


def merge(earlier: DataFrame, later: DataFrame, cols: Sequence[str] = presets.CLICK_COLS) -> DataFrame:
    """The summary of all rows behind two summaries."""
    none = "named_struct('n', 0L, 'mean', 0D, 'm2', 0D)"
    pairs = earlier.alias("a").join(later.alias("b"), _CUST, "full").selectExpr(
        _CUST, *[f"coalesce({side}.`{c}`, {none}) AS `{side}_{c}`" for c in cols for side in "ab"]
    )
    formula = """struct(
        {a}.n + {b}.n AS n,
        {a}.mean + ({b}.mean - {a}.mean) * {b}.n / greatest({a}.n + {b}.n, 1L) AS mean,
        {a}.m2 + {b}.m2 + pow({b}.mean - {a}.mean, 2) * {a}.n * {b}.n / greatest({a}.n + {b}.n, 1L) AS m2
    ) AS `{c}`"""
    return pairs.selectExpr(_CUST, *[formula.format(a=f"`a_{c}`", b=f"`b_{c}`", c=c) for c in cols])


def with_history(rows: DataFrame, summary: DataFrame, cols: Sequence[str] = presets.CLICK_COLS) -> DataFrame:
    """Add ``<c>_mean`` and ``<c>_std`` from a summary that includes the rows themselves.

    These are the columns that ``features.history_stats`` computes from all rows of a history.
    """
    joined = rows.alias("r").join(summary.alias("s"), _CUST, "left")
    stats = [f"CAST(CASE WHEN s.`{c}`.n > 0 THEN s.`{c}`.mean END AS FLOAT) AS `{c}_mean`" for c in cols]
    stats += [f"CAST(CASE WHEN s.`{c}`.n > 1 THEN sqrt(s.`{c}`.m2 / (s.`{c}`.n - 1)) END AS FLOAT) AS `{c}_std`" for c in cols]
    return joined.selectExpr(*[_CUST if name == _CUST else f"r.`{name}`" for name in rows.columns], *stats)
