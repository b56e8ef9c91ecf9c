"""Keeping a built mart up to date without building it again.

* ``add_month`` adds one newly delivered month and reads nothing older but stored histories;
* ``update_changed_months`` takes a full new delivery and rebuilds the months whose content changed.

Both may be stopped at any point and run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lendmart import presets
from lendmart.operators import digests, history, snapshots
from lendmart.operators.features import assemble_features
from lendmart.plans import backfill, histories, layers
from lendmart.sources import storage

DateLike = dt.date | str
REPORT = "layer string, table_name string, snapshot_date date, row_count bigint"


def add_month(
    spark: SparkSession,
    delivery: Mapping[str, DataFrame],
    contracts,
    out_root: str,
    month: DateLike,
    dpd: int = presets.DEFAULT_DPD,
    mob: int = presets.DEFAULT_MOB,
) -> None:
    """Add the month starting on ``month`` to all ten tables of a mart that holds the months before it.

    Other months are neither read nor written: a customer's clickstream history goes on from the
    summary that the last run stored. Adding the month again replaces it.
    """
    paths, month = layers.MartPaths(out_root), snapshots.as_date(month)
    histories.forget_history(spark, paths, month)
    silver = {}
    for table in presets.FEEDS:
        contract = layers.silver_contract(contracts, table)
        backfill.ingest_months(spark, delivery[table], table, paths, [month])
        bronze = layers.read_bronze(spark, paths.bronze(table), table, [month])
        layers.silver_refine(spark, table, bronze, contract, paths.silver(table), months=[month])
        silver[table] = snapshots.dates_filter(layers.read_silver(spark, paths.silver(table), contract), [month])
    labels, features = (layers.gold_contract(contracts, t) for t in (presets.LABEL_STORE, presets.FEATURE_STORE))
    layers.label_store_job(silver[presets.LOANS], labels, paths.gold(presets.LABEL_STORE), dpd=dpd, mob=mob, months=[month])
    clicks = history.with_history(silver[presets.CLICKSTREAM], histories.advance_history(spark, paths, contracts, month))
    store = assemble_features(silver[presets.FINANCIALS], silver[presets.ATTRIBUTES], clicks, features)
    storage.replace_months(store, paths.gold(presets.FEATURE_STORE), [month])


def changed_months(spark: SparkSession, feed: DataFrame, table: str, paths: layers.MartPaths, months: list[dt.date]) -> tuple[list, dict]:
    """The months in which a delivery differs from what bronze was built from, and the delivery's digests."""
    stored, found = backfill.stored_digests(spark, paths, table), digests.month_digests(feed, months)
    return [m for m in months if stored.get(m) != found.get(m)], found


def update_changed_months(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    contracts,
    out_root: str,
    start: DateLike = presets.BACKFILL_START,
    end: DateLike = presets.BACKFILL_END,
    dpd: int = presets.DEFAULT_DPD,
    mob: int = presets.DEFAULT_MOB,
) -> DataFrame:
    """Rebuild the months whose rows a full delivery changes, and what depends on them.

    Returns ``layer, table_name, snapshot_date, row_count`` of every rebuilt month, 0 where none of its rows are left.
    A changed clickstream month also changes the features of all later months, whose history holds it. Digests of the
    delivery are recorded last, so a stopped run is repeated whole. The mart must be complete: finish a stopped
    backfill first.
    """
    paths, months = layers.MartPaths(out_root), snapshots.month_starts(start, end)
    unfinished = [s.name for s in backfill.backfill_steps() if (storage.read_marker(spark, paths.marker(s.name)) or {}).get("state") != "done"]
    if unfinished:
        raise RuntimeError(f"the mart isn't complete; run the backfill again for {unfinished}")
    changed, found, report = {}, {}, []

    def rebuilt(layer: str, table: str, counts: Mapping[dt.date, int]) -> None:
        report.extend((layer, table, month, n) for month, n in counts.items())

    for table in presets.FEEDS:
        changed[table], found[table] = changed_months(spark, feeds[table], table, paths, months)
        if not changed[table]:
            continue
        if table == presets.CLICKSTREAM:
            histories.forget_history(spark, paths, changed[table][0])
        rows = snapshots.dates_filter(feeds[table], changed[table])
        rebuilt("bronze", table, storage.replace_months(rows, paths.bronze(table), changed[table]))
        bronze = layers.read_bronze(spark, paths.bronze(table), table, changed[table])
        audit = layers.silver_refine(spark, table, bronze, layers.silver_contract(contracts, table), paths.silver(table), months=changed[table])
        rebuilt("silver", table, dict.fromkeys(changed[table], 0) | {month: kept for _, month, _, kept, _ in audit})
    silver = {t: backfill.read_step_table(spark, paths, backfill.Step("silver", t), contracts) for t in presets.FEEDS}
    if changed[presets.LOANS]:
        contract = layers.gold_contract(contracts, presets.LABEL_STORE)
        counts = layers.label_store_job(silver[presets.LOANS], contract, paths.gold(presets.LABEL_STORE), dpd=dpd, mob=mob, months=changed[presets.LOANS])
        rebuilt("gold", presets.LABEL_STORE, counts)
    clicks = changed[presets.CLICKSTREAM]
    featured = {*changed[presets.FINANCIALS], *changed[presets.ATTRIBUTES], *(m for m in months if clicks and m >= clicks[0])}
    if featured:
        contract = layers.gold_contract(contracts, presets.FEATURE_STORE)
        tables = (silver[t] for t in (presets.FINANCIALS, presets.ATTRIBUTES, presets.CLICKSTREAM))
        rebuilt("gold", presets.FEATURE_STORE, layers.feature_store_job(*tables, contract, paths.gold(presets.FEATURE_STORE), months=sorted(featured)))
    if clicks:
        histories.advance_history(spark, paths, contracts, months[-1])
    for table in presets.FEEDS:
        backfill.record_digests(spark, paths, table, changed[table], found[table])
    return spark.createDataFrame(report, REPORT)
