"""Loan-ledger jobs: delinquency, label stores, ledger upserts and label restatements."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart import presets
from lendmart.functions import delinquency as dq
from lendmart.operators import snapshots
from lendmart.operators.delinquency import LABEL_COLUMNS, label_store_rows, with_delinquency
from lendmart.plans import inputs, layers
from lendmart.sources import feeds, storage

LEDGER_KEY = list(presets.FEED_KEYS[presets.LOANS])
BACKFILL_MONTHS = snapshots.month_starts(presets.BACKFILL_START, presets.BACKFILL_END)
# Ledger columns the labels and delinquency columns are derived from.
LABEL_INPUTS = ("Customer_ID", "installment_num", "overdue_amt", "due_amt")
DELINQUENCY_COLUMNS = ("loan_id", "snapshot_date", "Customer_ID", "mob", "installments_missed", "first_missed_date", "dpd")


def loan_delinquency(spark: SparkSession, root: str) -> DataFrame:
    """Months on book, missed instalments, first missed date and days past due per loan-month."""
    ledger = inputs.latest_ledger(spark, root, columns=[*LABEL_INPUTS])
    return with_delinquency(ledger).select(*DELINQUENCY_COLUMNS)


def _read_labels(spark: SparkSession, path: str, contract) -> DataFrame:
    return layers.read_silver(spark, path, contract).select(*LABEL_COLUMNS)


def label_store(spark: SparkSession, root: str) -> DataFrame:
    """Build the gold label store (30 days past due at month 6) and read it back.

    Silver ledger rows of the backfill months feed the job; the store is
    written partitioned by snapshot and each month is replaced on re-runs.
    """
    contracts = layers.contracts_from(spark, root)
    path = layers.MartPaths(storage.new_run_folder(spark, "label-store")).gold(presets.LABEL_STORE)
    # Silver keeps each loan-month's latest export; only the label inputs are carried.
    ledger = inputs.latest_ledger(spark, root, contracts, columns=LABEL_INPUTS)
    contract = layers.gold_contract(contracts, presets.LABEL_STORE)
    layers.label_store_job(ledger, contract, path, presets.BACKFILL_START, presets.BACKFILL_END)
    return _read_labels(spark, path, contract)


def label_store_all_dates(spark: SparkSession, root: str) -> DataFrame:
    """Label every ledger row at month 6 whatever its date, replacing the whole store."""
    contracts = layers.contracts_from(spark, root)
    path = layers.MartPaths(storage.new_run_folder(spark, "label-store-all")).gold(presets.LABEL_STORE)
    ledger = inputs.latest_ledger(spark, root, contracts, start=None, end=None, columns=LABEL_INPUTS)
    contract = layers.gold_contract(contracts, presets.LABEL_STORE)
    layers.label_store_job(ledger, contract, path)
    return _read_labels(spark, path, contract)


def labels_by_definition(ledger: DataFrame, definitions: DataFrame) -> DataFrame:
    """One label per ledger row and definition whose months on book it matches."""
    defs = definitions.select(
        F.col("definition_id").cast("bigint").alias("definition_id"),
        F.col("dpd").cast("int").alias("def_dpd"),
        F.col("mob").cast("int").alias("def_mob"),
    )
    rows = with_delinquency(ledger)
    joined = rows.join(defs, rows["mob"] == defs["def_mob"], "inner")
    return joined.select(
        "definition_id",
        "loan_id",
        "Customer_ID",
        dq.default_label(F.col("dpd"), F.col("def_dpd")).cast("int").alias("label"),
        dq.label_definition(F.col("def_dpd"), F.col("def_mob")).alias("label_def"),
        "snapshot_date",
    )


def label_store_by_definition(spark: SparkSession, root: str) -> DataFrame:
    """One label store per label definition, kept apart by a definition partition."""
    contracts = layers.contracts_from(spark, root)
    path = f"{storage.new_run_folder(spark, 'labels-by-definition')}/gold/label_store_by_definition"
    ledger = inputs.latest_ledger(spark, root, contracts, columns=LABEL_INPUTS)
    definitions = feeds.read_config(spark, root, presets.LABEL_DEFINITIONS)
    labels = labels_by_definition(ledger, definitions)
    write_definition_labels(labels, path)
    out = spark.read.schema(
        "loan_id string, Customer_ID string, label int, label_def string, definition_id bigint, snapshot_date date"
    ).parquet(path)
    return out.select("definition_id", "loan_id", "Customer_ID", "label", "label_def", "snapshot_date")


def write_definition_labels(labels: DataFrame, path: str) -> None:
    """Replace only the (definition, month) partitions present in ``labels``."""
    (
        labels.hint("rebalance", "definition_id", presets.SNAPSHOT_COL)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("definition_id", presets.SNAPSHOT_COL)
        .parquet(path)
    )


# ------------------------------------------------------------------ upserts


def merge_ledger(updates: DataFrame, path: str, contract, batch: int, months: Sequence[dt.date] = BACKFILL_MONTHS) -> list[dt.date]:
    """Merge typed ledger rows dated in ``months`` into the silver ledger as batch number ``batch``.

    The batch's versions are stored beside those of earlier batches and
    ``layers.read_merged`` gives each key's latest export (NULL earliest), so
    nothing is rewritten and merging the same rows again changes nothing.
    Returns the months that the batch touched.
    """
    return storage.write_batch(layers.one_per_key(updates, contract), path, batch, months)


def loan_ledger_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the loan feed of the backfill months into an empty silver ledger and read it back."""
    contracts = layers.contracts_from(spark, root)
    contract = layers.silver_contract(contracts, presets.LOANS)
    path = layers.MartPaths(storage.new_run_folder(spark, "ledger-upsert")).silver(presets.LOANS)
    merge_ledger(inputs.typed_ledger_rows(spark, root, contracts), path, contract, batch=0)
    return layers.read_merged(spark, path, presets.LOANS, contract, BACKFILL_MONTHS)


def label_restatements(spark: SparkSession, root: str, dpd: int = presets.DEFAULT_DPD, mob: int = presets.DEFAULT_MOB) -> DataFrame:
    """Keys with several export versions whose latest is at ``mob``: first and latest label."""
    rows = inputs.typed_ledger_rows(spark, root)
    fields = ["installment_num", "overdue_amt", "due_amt"]
    version = F.struct(F.col(presets.EXPORT_TS_COL).alias("ts"), *[F.col(c) for c in fields])
    per_key = rows.groupBy(*LEDGER_KEY).agg(
        (
            F.count_distinct(presets.EXPORT_TS_COL)
            + F.max(F.col(presets.EXPORT_TS_COL).isNull().cast("int"))
        ).cast("bigint").alias("versions"),
        F.min(version).alias("first"),
        F.max(version).alias("latest"),
    ).where(F.col("versions") >= 2)

    def label_of(v: str):
        snap = F.col(presets.SNAPSHOT_COL)
        missed = dq.installments_missed(F.col(f"{v}.overdue_amt"), F.col(f"{v}.due_amt"))
        first = dq.first_missed_date(snap, missed)
        days = dq.days_past_due(F.col(f"{v}.overdue_amt"), snap, first)
        return dq.default_label(days, dpd)

    out = per_key.where(F.col("latest.installment_num") == F.lit(mob)).select(
        *LEDGER_KEY, "versions", label_of("first").alias("first_label"), label_of("latest").alias("latest_label")
    )
    return out.withColumn("changed", F.col("first_label") != F.col("latest_label"))


def label_summary(spark: SparkSession, root: str) -> DataFrame:
    """Loans, defaults and default rate per month and label definition of the label store."""
    labels = label_store_rows(inputs.latest_ledger(spark, root, columns=LABEL_INPUTS))
    return summarize_labels(labels)


def summarize_labels(labels: DataFrame) -> DataFrame:
    agg = labels.groupBy(presets.SNAPSHOT_COL, "label_def").agg(
        F.count(F.lit(1)).cast("bigint").alias("loans"),
        F.sum((F.col("label") == 1).cast("long")).cast("bigint").alias("defaults"),
    )
    return agg.withColumn("default_rate", (F.col("defaults") / F.col("loans")).cast("double"))
