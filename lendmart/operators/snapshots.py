"""Snapshot calendars and snapshot filters.

A run covers the month starts from its start date's month through its end
date. Filters are plain predicates on the bare snapshot column, so Catalyst
pushes them to the Parquet scan and prunes snapshot partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart import presets


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_starts(start: dt.date | str, end: dt.date | str) -> list[dt.date]:
    """First days of the months from ``start``'s month through ``end``, inclusive.

    Empty when that first month start lies after ``end``.
    """
    start, end = as_date(start), as_date(end)
    out, y, m = [], start.year, start.month
    while (d := dt.date(y, m, 1)) <= end:
        out.append(d)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def month_calendar(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """The run's month starts as a one-column table, generated by Spark."""
    start, end = as_date(start), as_date(end)
    first = dt.date(start.year, start.month, 1)
    if first > end:
        return spark.createDataFrame([], f"{presets.SNAPSHOT_COL} date")
    seq = F.sequence(F.lit(first), F.lit(end), F.expr("interval 1 month"))
    return spark.range(1).select(F.explode(seq).alias(presets.SNAPSHOT_COL))


def in_month_starts(col: Column, start: dt.date | str, end: dt.date | str) -> Column:
    """True for month-start dates from ``start``'s month through ``end``."""
    start, end = as_date(start), as_date(end)
    first = dt.date(start.year, start.month, 1)
    return col.between(F.lit(first), F.lit(end)) & (F.dayofmonth(col) == F.lit(1))


def snapshot_filter(
    df: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    date_col: str = presets.SNAPSHOT_COL,
) -> DataFrame:
    """Rows dated on a month start of the range; with no range, every row."""
    if start is None and end is None:
        return df
    end = end if end is not None else start
    start = start if start is not None else end
    return df.where(in_month_starts(F.col(date_col), start, end))


def dates_filter(df: DataFrame, dates: Sequence[dt.date], date_col: str = presets.SNAPSHOT_COL) -> DataFrame:
    """Rows whose snapshot is one of ``dates``."""
    return df.where(F.col(date_col).isin([as_date(d) for d in dates]))


def history_filter(df: DataFrame, through: dt.date | str, date_col: str = presets.SNAPSHOT_COL) -> DataFrame:
    """Rows dated on or before ``through``, with no lower bound."""
    return df.where(F.col(date_col) <= F.lit(as_date(through)))


def skip_reason(col: Column, start: dt.date | str, end: dt.date | str) -> Column:
    """Why a dated run never ingests a row: outside the range or not a month start."""
    start, end = as_date(start), as_date(end)
    first = dt.date(start.year, start.month, 1)
    return (
        F.when(col < F.lit(first), F.lit("before_range"))
        .when(col > F.lit(end), F.lit("after_range"))
        .when(F.dayofmonth(col) != F.lit(1), F.lit("not_month_start"))
    )
