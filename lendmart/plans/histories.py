"""The stored clickstream history of every customer, from which a new month goes on.

One summary per customer stands for all months up to a stored one. A marker lists the
months whose summary is valid: those from a rewritten month on are not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart import presets
from lendmart.operators import history, snapshots
from lendmart.plans import layers
from lendmart.sources import storage

HISTORY = "clickstream_history"
SNAP = presets.SNAPSHOT_COL


def stored_months(spark: SparkSession, paths: layers.MartPaths) -> list[dt.date]:
    """The months through which a valid history is stored, in order."""
    marker = storage.read_marker(spark, paths.marker(HISTORY)) or {"months": []}
    return sorted(map(dt.date.fromisoformat, marker["months"]))


def _keep(spark: SparkSession, paths: layers.MartPaths, months: list[dt.date]) -> None:
    storage.write_marker(spark, paths.marker(HISTORY), {"months": [str(m) for m in sorted(set(months))]})


def forget_history(spark: SparkSession, paths: layers.MartPaths, since: dt.date) -> None:
    """No longer use histories that include ``since``: clickstream rows of that month are about to change."""
    months = stored_months(spark, paths)
    if months and months[-1] >= since:
        _keep(spark, paths, [m for m in months if m < since])


def read_history(spark: SparkSession, paths: layers.MartPaths, month: dt.date) -> DataFrame:
    return spark.read.parquet(storage.partition_path(paths.state(HISTORY), SNAP, month))


def advance_history(spark: SparkSession, paths: layers.MartPaths, contracts, month: dt.date) -> DataFrame:
    """Store and return the history through ``month``.

    It goes on from the latest earlier history; silver rows are read for the months since then only.
    """
    clicks = layers.read_silver(spark, paths.silver(presets.CLICKSTREAM), layers.silver_contract(contracts, presets.CLICKSTREAM))
    clicks = snapshots.history_filter(clicks, month)
    earlier = [m for m in stored_months(spark, paths) if m < month]
    if earlier:
        since = history.summarize(clicks.where(F.col(SNAP) > F.lit(earlier[-1])))
        through = history.merge(read_history(spark, paths, earlier[-1]), since)
    else:
        through = history.summarize(clicks)
    storage.replace_months(through.withColumn(SNAP, F.lit(month)), paths.state(HISTORY), [month])
    _keep(spark, paths, [*stored_months(spark, paths), month])
    return read_history(spark, paths, month)
