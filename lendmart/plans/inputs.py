"""The mart's standard inputs, built as lazy plans over the raw feeds.

Reports read the same silver-equivalent rows a backfill would write, but as
one plan over the feeds: the month filter reaches the Parquet scan and the
cleaning is a projection fused into the scan stage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendmart import presets
from lendmart.operators import dedup, snapshots
from lendmart.plans import layers
from lendmart.sources import feeds

DateLike = dt.date | str


def raw_feed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Every row of a feed as delivered, its declared columns only."""
    return feeds.read_feed(spark, root, table, gained=False)


def feed_months(
    spark: SparkSession,
    root: str,
    table: str,
    start: DateLike = presets.BACKFILL_START,
    end: DateLike = presets.BACKFILL_END,
) -> DataFrame:
    """Feed rows dated on the month starts of the range, as delivered."""
    return snapshots.snapshot_filter(raw_feed(spark, root, table), start, end)


def cleaned_rows(spark: SparkSession, root: str, table: str, contracts=None) -> DataFrame:
    """Every feed row (all dates, repeats kept), cleaned and typed by its silver contract."""
    contracts = contracts or layers.contracts_from(spark, root)
    return layers.clean_feed(raw_feed(spark, root, table), table, layers.silver_contract(contracts, table))


def silver_rows(
    spark: SparkSession,
    root: str,
    table: str,
    contracts=None,
    start: DateLike = presets.BACKFILL_START,
    end: DateLike = presets.BACKFILL_END,
) -> DataFrame:
    """What silver holds for the range: cleaned, typed, one row per key."""
    contracts = contracts or layers.contracts_from(spark, root)
    contract = layers.silver_contract(contracts, table)
    return layers.refine(feed_months(spark, root, table, start, end), table, contract)


def typed_ledger_rows(
    spark: SparkSession,
    root: str,
    contracts=None,
    start: DateLike | None = presets.BACKFILL_START,
    end: DateLike | None = presets.BACKFILL_END,
) -> DataFrame:
    """Ledger rows of the range (every row when both bounds are None), typed as silver types them."""
    contracts = contracts or layers.contracts_from(spark, root)
    contract = layers.silver_contract(contracts, presets.LOANS)
    rows = raw_feed(spark, root, presets.LOANS) if start is None and end is None else feed_months(spark, root, presets.LOANS, start, end)
    return layers.clean_feed(rows, presets.LOANS, contract)


def latest_ledger(
    spark: SparkSession,
    root: str,
    contracts=None,
    start: DateLike | None = presets.BACKFILL_START,
    end: DateLike | None = presets.BACKFILL_END,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per loan-month: the version with the latest export time (NULL earliest).

    Versions of a loan-month with the same export time are identical, so the
    survivor's values do not depend on which other columns are carried:
    ``columns`` limits the row to what the caller needs, and only those
    columns are read from the feed.
    """
    rows = typed_ledger_rows(spark, root, contracts, start, end)
    if columns is not None:
        keep = [*presets.FEED_KEYS[presets.LOANS], presets.EXPORT_TS_COL]
        rows = rows.select(*keep, *[c for c in columns if c not in keep])
    return dedup.latest_version(rows, presets.FEED_KEYS[presets.LOANS], presets.EXPORT_TS_COL)
