"""Bronze and silver build jobs for single feeds, each written to a fresh mart folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart import presets
from lendmart.plans import layers
from lendmart.sources import feeds, storage


def ingest_feed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Land one feed's backfill months in bronze and read the table back."""
    paths = layers.MartPaths(storage.new_run_folder(spark, f"bronze-{table}"))
    layers.bronze_ingest(feeds.read_feed(spark, root, table), paths.bronze(table), presets.BACKFILL_START, presets.BACKFILL_END)
    return layers.read_bronze(spark, paths.bronze(table), table)


def load_csv(
    spark: SparkSession,
    table: str,
    path: str,
    bronze_path: str,
    quarantine_path: str,
    delivery: str,
    start: layers.DateLike = presets.BACKFILL_START,
    end: layers.DateLike = presets.BACKFILL_END,
) -> DataFrame:
    """Load a feed's CSV delivery into bronze, and keep its damaged records of any date apart; returns these.

    Loading a delivery again replaces its months in bronze, and in the quarantine the records under its name.
    """
    sound, damaged = feeds.read_checked_csv(spark, path, presets.RAW_SCHEMAS[table])
    layers.bronze_ingest(sound, bronze_path, start, end)
    kept = damaged.select(presets.FEED_ENTITY[table], "fields", "reason", "record", F.lit(delivery).alias("delivery"))
    kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(quarantine_path)
    return spark.read.schema(kept.schema).parquet(quarantine_path).where(F.col("delivery") == delivery).drop("delivery")


def bronze_ingest_loans(spark: SparkSession, root: str) -> DataFrame:
    return ingest_feed(spark, root, presets.LOANS)


def bronze_ingest_financials(spark: SparkSession, root: str) -> DataFrame:
    return ingest_feed(spark, root, presets.FINANCIALS)


def bronze_ingest_attributes(spark: SparkSession, root: str) -> DataFrame:
    return ingest_feed(spark, root, presets.ATTRIBUTES)


def bronze_ingest_clickstream(spark: SparkSession, root: str) -> DataFrame:
    return ingest_feed(spark, root, presets.CLICKSTREAM)


def bronze_full_load_loans(spark: SparkSession, root: str) -> DataFrame:
    """Append the whole loan feed, every date, to an empty bronze table and read it back."""
    paths = layers.MartPaths(storage.new_run_folder(spark, "bronze-full-load"))
    layers.bronze_ingest(feeds.read_feed(spark, root, presets.LOANS), paths.bronze(presets.LOANS))
    return layers.read_bronze(spark, paths.bronze(presets.LOANS), presets.LOANS)


def refine_feed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Land a feed in bronze, build its silver table for the backfill months, read silver back."""
    contract = layers.silver_contract(layers.contracts_from(spark, root), table)
    paths = layers.MartPaths(storage.new_run_folder(spark, f"silver-{table}"))
    layers.bronze_ingest(feeds.read_feed(spark, root, table), paths.bronze(table), presets.BACKFILL_START, presets.BACKFILL_END)
    bronze = layers.read_bronze(spark, paths.bronze(table), table)
    layers.silver_refine(spark, table, bronze, contract, paths.silver(table), presets.BACKFILL_START, presets.BACKFILL_END)
    extra = f"{presets.EXPORT_TS_COL} timestamp" if table == presets.LOANS else None
    return layers.read_silver(spark, paths.silver(table), contract, extra)


def silver_refine_loans(spark: SparkSession, root: str) -> DataFrame:
    return refine_feed(spark, root, presets.LOANS)


def silver_refine_financials(spark: SparkSession, root: str) -> DataFrame:
    return refine_feed(spark, root, presets.FINANCIALS)


def silver_refine_attributes(spark: SparkSession, root: str) -> DataFrame:
    return refine_feed(spark, root, presets.ATTRIBUTES)


def silver_refine_clickstream(spark: SparkSession, root: str) -> DataFrame:
    return refine_feed(spark, root, presets.CLICKSTREAM)


def silver_all_dates(spark: SparkSession, root: str) -> DataFrame:
    """Refine a full load of every feed, all dates included, and report the duplicates dropped."""
    contracts = layers.contracts_from(spark, root)
    paths = layers.MartPaths(storage.new_run_folder(spark, "silver-all"))
    report = []
    for table in presets.FEED_KEYS:
        layers.bronze_ingest(feeds.read_feed(spark, root, table), paths.bronze(table))
        bronze = layers.read_bronze(spark, paths.bronze(table), table)
        report += layers.silver_refine(spark, table, bronze, layers.silver_contract(contracts, table), paths.silver(table))
    counts = [(table, n_in, n_out, dropped) for table, _, n_in, n_out, dropped in report]
    return spark.createDataFrame(counts, "table_name string, rows_in bigint, rows_out bigint, dropped bigint")
