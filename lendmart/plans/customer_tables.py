"""Customer tables laid out for joins: the feature store, assembled without a shuffle.

The cleaned customer feeds are stored as catalog tables, bucketed and sorted by customer
and month. Tables with equal buckets join where they lie, so the shuffle is paid once, when
they are stored, and not by every feature table that is built from them. Keys are unique and
buckets are dealt by customer and month together, so no customer makes a bucket large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendmart import presets
from lendmart.operators import features as feat
from lendmart.operators.contracts import Contract
from lendmart.plans import inputs, layers
from lendmart.sources import storage

KEY = [presets.CUSTOMER_COL, presets.SNAPSHOT_COL]
TABLES = (presets.FINANCIALS, presets.ATTRIBUTES, presets.CLICKSTREAM)


def store_tables(
    financials: DataFrame, attributes: DataFrame, clickstream: DataFrame, database: str, folder: str, buckets: int | None = None
) -> None:
    """Store cleaned customer rows, one row per key, in a new ``database`` whose files lie in ``folder``.

    Clickstream rows are stored with their point-in-time history. Each bucket is one sorted file; choose ``buckets`` so
    that the largest table has 128-256 MB in each (default: the session's shuffle partitions). An existing database is
    never replaced: store later data under a new name. Other sessions see the tables if the catalog is a lasting one.
    """
    spark = financials.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{folder}'")
    for table, rows in zip(TABLES, (financials, attributes, feat.history_stats(clickstream))):
        rows.repartition(buckets, *KEY).write.bucketBy(buckets, *KEY).sortBy(*KEY).saveAsTable(f"`{database}`.`{table}`")


def stored_features(spark: SparkSession, database: str, contract: Contract) -> DataFrame:
    """The feature store of all stored financial rows, joined bucket by bucket; filter it by month as needed."""
    return feat.assemble_features(*(spark.table(f"`{database}`.`{table}`") for table in TABLES), contract)


def feature_store_bucketed(spark: SparkSession, root: str) -> DataFrame:
    """Store the customer feeds of the backfill months in buckets and assemble the feature store from them; one row per feature."""
    contracts = layers.contracts_from(spark, root)
    folder = storage.new_run_folder(spark, "customer-tables")
    database = folder.rsplit("/", 1)[1].replace("-", "_")
    store_tables(*(inputs.silver_rows(spark, root, table, contracts) for table in TABLES), database, folder)
    return feat.features_long(stored_features(spark, database, layers.gold_contract(contracts, presets.FEATURE_STORE)))
