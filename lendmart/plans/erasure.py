"""Erasing customers from every table of a mart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart import presets
from lendmart.operators.skew import join_one_per_key
from lendmart.plans import backfill, histories, layers
from lendmart.sources import feeds, storage

CUST, LOAN, SNAP = presets.CUSTOMER_COL, presets.LOAN_COL, presets.SNAPSHOT_COL
#: Columns of the report: rows removed from each bronze table.
COUNTS = {
    presets.LOANS: "ledger_rows",
    presets.FINANCIALS: "financial_rows",
    presets.ATTRIBUTES: "attribute_rows",
    presets.CLICKSTREAM: "clickstream_rows",
}


def owner(rows: DataFrame) -> Column:
    """Whom a row belongs to: the customer it names, else the customers of its loan, else nobody."""
    named = F.concat(F.lit("customer "), F.col(CUST))
    return F.coalesce(named, F.concat(F.lit("loan "), F.col(LOAN))) if LOAN in rows.columns else named


def owners_to_erase(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """``owner, Customer_ID`` of all rows that belong to a requested customer.

    A loan is owned by every customer that any of its ledger rows names; it matters only for loans with rows that name none.
    """
    asked = requests.select(CUST).where(F.col(CUST).isNotNull()).distinct()
    unnamed = ledger.where(F.col(CUST).isNull()).select(LOAN).distinct()
    holders = ledger.where(F.col(CUST).isNotNull()).select(LOAN, CUST).distinct()
    loans = join_one_per_key(holders.join(unnamed, LOAN, "left_semi"), asked, CUST)
    return asked.select(F.concat(F.lit("customer "), F.col(CUST)).alias("owner"), CUST).unionByName(
        loans.select(F.concat(F.lit("loan "), F.col(LOAN)).alias("owner"), CUST)
    )


def removed_rows(tables: dict[str, DataFrame], owners: DataFrame) -> DataFrame:
    """Rows per requested customer in each of the bronze ``tables``; one of several customers counts for each."""
    per_owner = [
        rows.select(owner(rows).alias("owner"))
        .groupBy("owner")
        .agg(*[(F.count(F.lit(1)) if t == table else F.lit(0)).cast("long").alias(c) for t, c in COUNTS.items()])
        for table, rows in tables.items()
    ]
    found = reduce(DataFrame.unionByName, per_owner).join(owners, "owner")
    return found.groupBy(CUST).agg(*[F.sum(c).alias(c) for c in COUNTS.values()])


def _erase(spark: SparkSession, path: str, owners: DataFrame) -> None:
    """Rewrite the months of a table that hold rows of ``owners`` (one row each) without these rows; leave the others."""
    storage.finish_rewrite(spark, path)

    def marked(rows: DataFrame) -> DataFrame:
        return rows.withColumn("owner", owner(rows)).join(owners.withColumn("erased", F.lit(True)), "owner", "left")

    rows = feeds.read_table(spark, path, merge_schema=True)
    keys = marked(rows.select(*[c for c in (SNAP, CUST, LOAN) if c in rows.columns]))
    months = sorted(r[0] for r in keys.where("erased").select(SNAP).distinct().collect())
    if months:
        kept = marked(feeds.read_months(spark, path, months)).where("erased IS NULL").select(*rows.columns)
        storage.rewrite_months(kept, path, months)


def erase_customers(spark: SparkSession, requests: DataFrame, out_root: str) -> DataFrame:
    """Remove all rows of the requested customers from a mart and report how many bronze rows each had.

    ``requests`` has the ids in ``Customer_ID``, compared exactly. All ten tables and the stored clickstream
    histories lose these rows; other rows and months without any stay as they are. A ledger row without a customer
    belongs to all customers that other bronze rows of its loan name. Returns one row per customer with bronze
    rows; customers erased before have none. The ledger in bronze, which tells whose the loans are, comes
    last, so a stopped run can be repeated (its report then covers what was left).
    """
    paths = layers.MartPaths(out_root)
    steps = sorted(backfill.backfill_steps(), key=lambda s: (s.layer == "bronze", s.table == presets.LOANS))
    bronze = {t: layers.read_bronze(spark, paths.bronze(t), t) for t in COUNTS}
    owners = storage.checkpointed(owners_to_erase(requests, bronze[presets.LOANS]))
    report = storage.checkpointed(removed_rows(bronze, owners))
    # Spark knows the size of files: it sends a short list of owners to the tables instead of shuffling these.
    listed = storage.new_run_folder(spark, "owners")
    owners.select("owner").distinct().write.parquet(listed)
    once = spark.read.schema("owner string").parquet(listed)
    for path in [paths.state(histories.HISTORY), *(backfill.step_path(paths, step) for step in steps)]:
        if storage.path_exists(spark, path):
            _erase(spark, path, once)
    storage.drop_copy(spark, listed)
    return report
