"""Streaming jobs of the mart.

Every job reads a feed as a stream of Parquet files with the feed's declared
schema (no inference), keeps its progress in a checkpoint folder and may be
stopped and restarted at any point. Jobs run until they have caught up
with the files present (``availableNow``) and can be started again later to
pick up new files.

Jobs that merge use ``foreachBatch``: each micro-batch is written to partitions
of its own (month and batch number), so a replayed batch replaces its own rows
only, and no earlier batch's rows are read back or rewritten. Readers choose
among the versions of a key. No streaming state grows with the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendmart import presets
from lendmart.operators import contracts as ct
from lendmart.operators import dedup, snapshots
from lendmart.operators.delinquency import label_store_rows, with_delinquency
from lendmart.operators.features import feature_store, history_long, history_stats
from lendmart.plans import layers
from lendmart.plans.portfolio import portfolio_totals
from lendmart.sources import feeds, storage

SNAP = presets.SNAPSHOT_COL
LEDGER_KEY = list(presets.FEED_KEYS[presets.LOANS])


def feed_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed's arriving Parquet files as a stream, with the feed's declared schema."""
    reader = spark.readStream.schema(presets.RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Feed each micro-batch to ``handle`` until the stream has caught up."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _in_range(df: DataFrame, start, end) -> DataFrame:
    return snapshots.snapshot_filter(df, start, end)


# ------------------------------------------------------------------- bronze


def stream_bronze(
    spark: SparkSession,
    source: str,
    table: str,
    bronze_path: str,
    checkpoint: str,
    start=presets.BACKFILL_START,
    end=presets.BACKFILL_END,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append arriving rows of the range's month starts to bronze, exactly once.

    The Parquet file sink commits each micro-batch's files in its own log,
    so restarts neither lose nor repeat rows; late rows land in their month.
    """
    rows = _in_range(feed_stream(spark, source, table, max_files_per_trigger), start, end)
    query = (
        rows.writeStream.format("parquet")
        .partitionBy(SNAP)
        .option("checkpointLocation", checkpoint)
        .option("path", bronze_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ------------------------------------------------------------------- silver


def stream_silver(
    spark: SparkSession,
    source: str,
    table: str,
    contract: ct.Contract,
    silver_path: str,
    checkpoint: str,
    on_batch: Callable[[list[dt.date], int], None] | None = None,
    start=presets.BACKFILL_START,
    end=presets.BACKFILL_END,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep a feed's silver table current; ``layers.read_merged`` reads it with one row per key.

    A late correction of the ledger wins by its export time, whenever it
    arrives. ``on_batch`` is called after each batch with the months it touched and
    its number, so dependent tables can restate what it changed.
    """
    rows = _in_range(feed_stream(spark, source, table, max_files_per_trigger), start, end)

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = layers.refine(batch, table, contract)
        months = storage.write_batch(kept, silver_path, batch_id, snapshots.month_starts(start, end))
        if on_batch and months:
            on_batch(months, batch_id)

    run_batches(rows, handle, checkpoint)


def stream_first_arrivals(
    spark: SparkSession,
    source: str,
    contract: ct.Contract,
    ledger_path: str,
    checkpoint: str,
    on_batch: Callable[[list[dt.date], int], None] | None = None,
    start=presets.BACKFILL_START,
    end=presets.BACKFILL_END,
    max_files_per_trigger: int | None = None,
) -> None:
    """Insert each loan-month into the silver ledger when it first arrives; later copies change nothing.

    Of copies in one batch the latest export stays. A batch is compared with
    the keys of earlier batches in the months it touches.
    """
    rows = _in_range(feed_stream(spark, source, presets.LOANS, max_files_per_trigger), start, end)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = [r[0] for r in batch.select(SNAP).distinct().collect()]
        arrived = layers.refine(batch, presets.LOANS, contract)
        stored = layers.read_batches(spark, ledger_path, presets.LOANS, contract, touched)
        known = stored.where(F.col(storage.BATCH_COL) < batch_id).select(*[F.col(c).alias(f"_{c}") for c in LEDGER_KEY])
        same_key = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LEDGER_KEY]
        months = storage.write_batch(arrived.join(known, same_key, "left_anti"), ledger_path, batch_id, touched)
        if on_batch and months:
            on_batch(months, batch_id)

    run_batches(rows, handle, checkpoint)


def stream_label_store(
    spark: SparkSession,
    source: str,
    contracts,
    ledger_path: str,
    label_path: str,
    checkpoint: str,
    dpd: int = presets.DEFAULT_DPD,
    mob: int = presets.DEFAULT_MOB,
    start=presets.BACKFILL_START,
    end=presets.BACKFILL_END,
    max_files_per_trigger: int | None = None,
) -> None:
    """Label each loan-month at ``mob`` once, from the row that first entered the streamed silver ledger."""
    silver = layers.silver_contract(contracts, presets.LOANS)
    gold = layers.gold_contract(contracts, presets.LABEL_STORE)

    def label(months: list[dt.date], batch_id: int) -> None:
        ledger = layers.read_batches(spark, ledger_path, presets.LOANS, silver, months)
        inserted = ledger.where(F.col(storage.BATCH_COL) == batch_id)
        labels = ct.conform_types(label_store_rows(inserted, dpd, mob), gold, keep_undeclared=False)
        storage.write_batch(labels, label_path, batch_id, months)

    stream_first_arrivals(spark, source, silver, ledger_path, checkpoint, label, start, end, max_files_per_trigger)


def restate_portfolio(spark: SparkSession, ledger_path: str, contract: ct.Contract, totals_path: str, months: list[dt.date]) -> None:
    """Recompute the monthly portfolio totals of ``months`` from the silver ledger."""
    ledger = layers.read_merged(spark, ledger_path, presets.LOANS, contract, months)
    storage.replace_months(portfolio_totals(with_delinquency(ledger)), totals_path, months)


# ------------------------------------------------------- customer features


#: Records, beside a restated table's data, its last restatement and the batches that this one has seen.
_RESTATED = "_restated"


def changed_customers(silver: dict[str, DataFrame], since: dict[str, int]) -> DataFrame:
    """Customers with rows in later batches of a table than ``since`` has for it, each with the first month that these touch."""
    later = [rows.where(F.col(storage.BATCH_COL) > since[t]).select(presets.CUSTOMER_COL, SNAP) for t, rows in silver.items()]
    return reduce(DataFrame.unionByName, later).groupBy(presets.CUSTOMER_COL).agg(F.min(SNAP).alias("_from"))


def rows_of_customers(rows: DataFrame, customers: DataFrame | None, contract: ct.Contract) -> DataFrame:
    """The silver rows of ``changed_customers`` (None: all), one per key, with the month to restate from unless they are all.

    They are shuffled once, by customer, which also suits the history and the feature store's joins. As every batch holds
    one row per key, no customer has more than a row per month and batch.
    """
    rows, customer = rows.drop(storage.BATCH_COL), F.col(presets.CUSTOMER_COL)
    if customers is not None:
        changed = customers.withColumnRenamed(presets.CUSTOMER_COL, "_customer")
        rows = rows.join(changed, customer == F.col("_customer"), "left").drop("_customer")
        # Rows without a customer match nothing; they have no history, and each is restated by itself.
        rows = rows.withColumn("_from", F.when(customer.isNull(), F.col(SNAP)).otherwise(F.col("_from"))).where("_from IS NOT NULL")
    return layers.one_per_key(rows.repartition(customer), contract)


def from_change_on(rows: DataFrame) -> DataFrame:
    """Of ``rows_of_customers``, the months to restate."""
    return rows.where(F.col(SNAP) >= F.col("_from")).drop("_from") if "_from" in rows.columns else rows


def restate_changes(
    spark: SparkSession,
    silver: dict[str, DataFrame],
    path: str,
    restated: Callable[[DataFrame | None], DataFrame],
    months: list[dt.date],
) -> None:
    """Restate a table once for everything that the feeds' silver tables gained since its last restatement.

    ``restated`` gets the changed customers, None when that is everybody. A restatement that was stopped is repeated under its number.
    """
    done = storage.read_marker(spark, f"{path}/{_RESTATED}") or {"number": -1, "seen": dict.fromkeys(silver, -1)}
    last = {t: rows.agg(F.max(storage.BATCH_COL)).first()[0] for t, rows in silver.items()}
    seen = {t: done["seen"][t] if n is None else n for t, n in last.items()}
    if seen == done["seen"]:
        return
    number, customers = done["number"] + 1, None
    if number:
        customers = changed_customers(silver, done["seen"])
    storage.write_batch(restated(customers), path, number, months)
    storage.write_marker(spark, f"{path}/{_RESTATED}", {"number": number, "seen": seen})


def latest_restatement(rows: DataFrame) -> DataFrame:
    """The customer-months of a table restated in batches, each as last restated."""
    return dedup.latest_version(rows, [presets.CUSTOMER_COL, SNAP], storage.BATCH_COL).drop(storage.BATCH_COL)


def stream_clickstream_history(
    spark: SparkSession,
    source: str,
    contract: ct.Contract,
    silver_path: str,
    history_path: str,
    checkpoint: str,
    start=presets.BACKFILL_START,
    end=presets.BACKFILL_END,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep clickstream history statistics current, late months included.

    Once the stream has caught up, the customers of its new rows are restated, from the first month that changes on.
    ``read_history`` reads the result.
    """
    stream_silver(spark, source, presets.CLICKSTREAM, contract, silver_path, checkpoint, None, start, end, max_files_per_trigger)
    span = snapshots.month_starts(start, end)
    silver = layers.read_batches(spark, silver_path, presets.CLICKSTREAM, contract, span)

    def restated(customers: DataFrame | None) -> DataFrame:
        return from_change_on(history_stats(rows_of_customers(silver, customers, contract)))

    restate_changes(spark, {presets.CLICKSTREAM: silver}, history_path, restated, span)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """Current history statistics, one row per customer-month and feature."""
    return history_long(latest_restatement(spark.read.parquet(history_path)))


FEATURE_FEEDS = (presets.FINANCIALS, presets.ATTRIBUTES, presets.CLICKSTREAM)


def restate_features(spark: SparkSession, silver_paths: dict[str, str], contracts, store_path: str) -> None:
    """Restate the feature rows of the customers whose silver rows changed, from the first month that changes on."""
    span = snapshots.month_starts(presets.BACKFILL_START, presets.BACKFILL_END)
    silver = {t: layers.silver_contract(contracts, t) for t in FEATURE_FEEDS}
    stored = {t: layers.read_batches(spark, silver_paths[t], t, silver[t], span) for t in FEATURE_FEEDS}

    def restated(customers: DataFrame | None) -> DataFrame:
        fin, attr, clicks = (rows_of_customers(stored[t], customers, silver[t]) for t in FEATURE_FEEDS)
        return feature_store(from_change_on(fin), attr.drop("_from"), clicks.drop("_from"), layers.gold_contract(contracts, presets.FEATURE_STORE))

    restate_changes(spark, stored, store_path, restated, span)


def stream_feature_store(
    spark: SparkSession,
    sources: dict[str, str],
    contracts,
    silver_paths: dict[str, str],
    store_path: str,
    checkpoints: dict[str, str],
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep the point-in-time feature store current from the three customer feeds.

    Each feed's stream merges into its silver table. Once all have caught up, the customers of the new rows are restated,
    in the months that these can change: a late clickstream month corrects all later ones. ``read_feature_store`` reads
    the result.
    """
    for table in FEATURE_FEEDS:
        contract = layers.silver_contract(contracts, table)
        stream_silver(
            spark, sources[table], table, contract, silver_paths[table], checkpoints[table], max_files_per_trigger=max_files_per_trigger
        )
    restate_features(spark, silver_paths, contracts, store_path)


def read_feature_store(spark: SparkSession, store_path: str, contract: ct.Contract) -> DataFrame:
    """The streamed feature store as last restated, in contract order."""
    return latest_restatement(spark.read.parquet(store_path)).select(*contract.names)


# ------------------------------------------------------------ de-duplication


def stream_dedup_watermark(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    lateness: str = "60 days",
    start=presets.BACKFILL_START,
    end=presets.BACKFILL_END,
    max_files_per_trigger: int | None = None,
) -> None:
    """Drop re-sent ledger rows with bounded state; ``layers.read_batches`` reads the result.

    A row is late, and discarded, when its snapshot lies ``lateness`` or more
    before the latest snapshot of earlier batches. Of the others, rows equal in
    loan, snapshot and export time are repeats, and one stays. A batch is compared with the
    stored keys of the snapshots that are not late yet; earlier ones are never read again.
    """
    months = snapshots.month_starts(start, end)
    keys = [*LEDGER_KEY, presets.EXPORT_TS_COL]
    schema = StructType.fromDDL(presets.RAW_SCHEMAS[presets.LOANS]).add(storage.BATCH_COL, "integer")

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = feeds.read_table(spark, out_path, schema).where(F.col(storage.BATCH_COL) < batch_id)
        # The latest snapshot is never late, so it is always among the stored ones.
        latest = stored.agg(F.max(SNAP)).first()[0]
        if latest is None:
            fresh = dedup.dedup_by_key(batch, keys)
        else:
            late = spark.sql(f"SELECT CAST(DATE'{latest}' - INTERVAL {lateness} AS DATE)").first()[0]
            known = stored.where(F.col(SNAP) > F.lit(late)).select(*[F.col(c).alias(f"_{c}") for c in keys])
            same_key = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
            fresh = dedup.dedup_by_key(batch.where(F.col(SNAP) > F.lit(late)), keys).join(known, same_key, "left_anti")
        storage.write_batch(fresh, out_path, batch_id, months)

    run_batches(_in_range(feed_stream(spark, source, presets.LOANS, max_files_per_trigger), start, end), handle, checkpoint)
