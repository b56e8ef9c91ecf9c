"""Portfolio reports over the latest-version loan ledger.

All reports start from one plan: the ledger of the backfill months with
each loan-month's latest export and its delinquency columns. Per-loan
sequences (roll rates, spells, gaps) use windows partitioned by loan, which
is evenly spread even when one customer holds a large share of the loans.
Per-customer and per-month totals are hash aggregations with map-side
partial aggregation, so a pooled account with a large share of the rows is
reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendmart import presets
from lendmart.functions import delinquency as dq
from lendmart.operators import sketches as sk
from lendmart.operators.delinquency import with_delinquency
from lendmart.plans import inputs
from lendmart.plans.ledger import BACKFILL_MONTHS
from lendmart.sources import feeds, storage

SNAP = presets.SNAPSHOT_COL
LOAN = presets.LOAN_COL
CUST = presets.CUSTOMER_COL


DELINQUENCY_INPUTS = ("installment_num", "overdue_amt", "due_amt")


def delinquent_ledger(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Latest-version ledger with months on book and days past due, plus ``columns``."""
    return with_delinquency(inputs.latest_ledger(spark, root, columns=[*DELINQUENCY_INPUTS, *columns]))


def dpd_bucket_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Loans, balance and overdue amount per month and days-past-due bucket."""
    df = delinquent_ledger(spark, root, "balance").withColumn("dpd_bucket", dq.dpd_bucket(F.col("dpd")))
    return df.groupBy(SNAP, "dpd_bucket").agg(
        F.count(F.lit(1)).cast("bigint").alias("loans"),
        F.sum(F.col("balance").cast("double")).alias("balance"),
        F.sum(F.col("overdue_amt").cast("double")).alias("overdue"),
    )


def bucket_moves(spark: SparkSession, root: str) -> DataFrame:
    """Bucket-to-bucket transitions of loans present in a month and the month before, one row each."""
    w = Window.partitionBy(LOAN).orderBy(SNAP)
    df = delinquent_ledger(spark, root).select(LOAN, SNAP, dq.dpd_bucket(F.col("dpd")).alias("to_bucket"))
    df = df.withColumns({"prev_date": F.lag(SNAP).over(w), "from_bucket": F.lag("to_bucket").over(w)})
    return df.where(F.col("prev_date") == F.add_months(F.col(SNAP), -1)).drop("prev_date")


def roll_rate_matrix(spark: SparkSession, root: str) -> DataFrame:
    """How many loans moved between two buckets from one month to the next, and their share of the first one."""
    counts = bucket_moves(spark, root).groupBy(SNAP, "from_bucket", "to_bucket").agg(F.count(F.lit(1)).cast("bigint").alias("loans"))
    # The counts table is tiny (months x buckets^2): a window over it is cheap.
    per_from = Window.partitionBy(SNAP, "from_bucket")
    return counts.withColumn("share", (F.col("loans") / F.sum("loans").over(per_from)).cast("double"))


def cohort_loans(spark: SparkSession, root: str, dpd: int) -> DataFrame:
    """One row per start-month cohort, month on book and loan: whether it was at least ``dpd`` days past due (``hit``)."""
    df = delinquent_ledger(spark, root, "loan_start_date").where(F.col("loan_start_date").isNotNull() & F.col("mob").isNotNull())
    df = df.withColumn("cohort_month", F.trunc("loan_start_date", "month"))
    return df.groupBy("cohort_month", "mob", LOAN).agg(F.coalesce(F.max((F.col("dpd") >= dpd).cast("int")), F.lit(0)).alias("hit"))


def vintage_default_curve(spark: SparkSession, root: str, dpd: int = presets.DEFAULT_DPD) -> DataFrame:
    """Share of each start-month cohort's loans at least ``dpd`` days past due, by month on book."""
    out = cohort_loans(spark, root, dpd).groupBy("cohort_month", "mob").agg(
        F.count(F.lit(1)).cast("bigint").alias("loans"), F.sum("hit").cast("bigint").alias("defaulted")
    )
    return out.withColumn("default_rate", (F.col("defaulted") / F.col("loans")).cast("double"))


def by_segment(spark: SparkSession, root: str, loans: DataFrame, keys: list[str], totals: dict[str, Column]) -> DataFrame:
    """``totals`` of ``loans`` per ``keys``, once for every attribute of how the loans were sold and each of its values.

    Loans without a value, or not known to have been sold at all, form the segment NULL. Rows are added up per
    combination of attributes first, so only these few are repeated per attribute.
    """
    sold = feeds.read_config(spark, root, presets.ORIGINATIONS).select(LOAN, *presets.SEGMENTS)
    combined = loans.join(sold, LOAN, "left").groupBy(*presets.SEGMENTS, *keys).agg(*[total.alias(name) for name, total in totals.items()])
    attributes = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("segment")) for c in presets.SEGMENTS])
    spread = combined.select(F.inline(attributes).alias("attribute", "segment"), *keys, *totals)
    return spread.groupBy("attribute", "segment", *keys).agg(*[F.sum(name).cast("bigint").alias(name) for name in totals])


def segment_roll_rates(spark: SparkSession, root: str) -> DataFrame:
    """Roll rates between days-past-due buckets by product, sales channel and region."""
    keys = [SNAP, "from_bucket", "to_bucket"]
    counts = by_segment(spark, root, bucket_moves(spark, root), keys, {"loans": F.count(F.lit(1))})
    per_from = Window.partitionBy("attribute", "segment", SNAP, "from_bucket")
    return counts.withColumn("share", F.col("loans") / F.sum("loans").over(per_from))


def segment_vintage_curve(spark: SparkSession, root: str, dpd: int = presets.DEFAULT_DPD) -> DataFrame:
    """Vintage curves by product, sales channel and region."""
    totals = {"loans": F.count(F.lit(1)), "defaulted": F.sum("hit")}
    curve = by_segment(spark, root, cohort_loans(spark, root, dpd), ["cohort_month", "mob"], totals)
    return curve.withColumn("default_rate", F.col("defaulted") / F.col("loans"))


def delinquency_spells(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of consecutive months a loan stays past due."""
    w = Window.partitionBy(LOAN).orderBy(SNAP)
    df = delinquent_ledger(spark, root).select(LOAN, SNAP, "dpd")
    df = df.withColumns({"prev_date": F.lag(SNAP).over(w), "prev_dpd": F.lag("dpd").over(w)})
    late = F.coalesce(F.col("dpd") > 0, F.lit(False))
    continues = (F.col("prev_date") == F.add_months(F.col(SNAP), -1)) & F.coalesce(F.col("prev_dpd") > 0, F.lit(False))
    df = df.withColumn("starts", (late & ~F.coalesce(continues, F.lit(False))).cast("int"))
    df = df.withColumn("spell", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (
        df.where(late)
        .groupBy(LOAN, "spell")
        .agg(
            F.min(SNAP).alias("spell_start"),
            F.max(SNAP).alias("spell_end"),
            F.count(F.lit(1)).cast("int").alias("months"),
            F.max("dpd").cast("int").alias("max_dpd"),
        )
        .drop("spell")
    )


def first_default_snapshot(spark: SparkSession, root: str, dpd: int = presets.DEFAULT_DPD) -> DataFrame:
    """First month each loan reached ``dpd`` days past due, and its months observed."""
    df = delinquent_ledger(spark, root)
    hit = F.when(F.col("dpd") >= dpd, F.struct(F.col(SNAP).alias("d"), F.col("mob").alias("m")))
    out = df.groupBy(LOAN).agg(F.min(hit).alias("first"), F.count(F.lit(1)).cast("bigint").alias("months_observed"))
    return out.select(
        LOAN,
        F.col("first.d").alias("first_default_date"),
        F.col("first.m").cast("int").alias("mob_at_default"),
        F.col("first").isNotNull().cast("int").alias("ever_default"),
        "months_observed",
    )


def portfolio_totals(ledger: DataFrame) -> DataFrame:
    """Monthly totals of a delinquency-annotated ledger with one row per loan-month."""
    return ledger.groupBy(SNAP).agg(
        F.count(F.lit(1)).cast("bigint").alias("loans"),
        F.count_distinct(F.col(CUST)).cast("bigint").alias("customers"),
        F.sum(F.col("balance").cast("double")).alias("total_balance"),
        F.sum(F.col("overdue_amt").cast("double")).alias("total_overdue"),
        F.count_if(F.col("dpd") > 0).cast("bigint").alias("delinquent_loans"),
        F.count_if(F.col("dpd") >= presets.DEFAULT_DPD).cast("bigint").alias("defaulted_loans"),
        F.count_if(F.col("dpd").isNull()).cast("bigint").alias("unknown_dpd"),
    )


def portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    """Loans, customers, balances, overdue amounts and delinquent counts per month."""
    return portfolio_totals(delinquent_ledger(spark, root, CUST, "balance"))


EXPOSURE_INPUTS = (CUST, "loan_amt", "balance")


def exposure(ledger: DataFrame) -> DataFrame:
    """Per customer and month: loans, amounts and worst days past due."""
    return (
        ledger.where(F.col(CUST).isNotNull())
        .groupBy(CUST, SNAP)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("loans"),
            F.sum(F.col("loan_amt").cast("double")).alias("total_loan_amt"),
            F.sum(F.col("balance").cast("double")).alias("total_balance"),
            F.sum(F.col("overdue_amt").cast("double")).alias("total_overdue"),
            F.max("dpd").cast("int").alias("max_dpd"),
            F.count_if(F.col("dpd") > 0).cast("bigint").alias("delinquent_loans"),
        )
    )


def customer_loan_exposure(spark: SparkSession, root: str) -> DataFrame:
    return exposure(delinquent_ledger(spark, root, *EXPOSURE_INPUTS))


def top_exposure_customers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per month, the ``k`` customers with the largest total balance.

    Ranked with ``row_number`` and a limit filter, which Spark plans as a
    per-task top-k before the shuffle: each task sends at most ``k`` rows per
    month.
    """
    ex = exposure(delinquent_ledger(spark, root, *EXPOSURE_INPUTS))
    w = Window.partitionBy(SNAP).orderBy(F.col("total_balance").desc_nulls_last(), F.col(CUST).asc())
    ranked = ex.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(SNAP, F.col("rank").cast("int"), CUST, "total_balance", "loans")


def stored_sketches(sketches: DataFrame, name: str) -> DataFrame:
    """Store the sketches of the backfill months in a table by month, to which later months are added, and read it back."""
    path = storage.new_run_folder(sketches.sparkSession, name)
    storage.replace_months(sketches, path, BACKFILL_MONTHS)
    return sketches.sparkSession.read.schema(sketches.schema).parquet(path)


def approx_dpd_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and tail days past due of delinquent loans per month, from stored sketches."""
    late = delinquent_ledger(spark, root).where(F.col("dpd") > 0)
    sketches = stored_sketches(sk.value_sketches(late, F.col("dpd")), "dpd-sketches")
    out = sk.quantiles(sketches, [SNAP], [0.5, 0.9, 0.99])
    return out.select(
        SNAP, F.col("n").alias("delinquent"), *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def approx_heavy_customers(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of all ledger rows of the backfill months, from stored sketches.

    Each task tracks a bounded number of customers, so neither memory nor the shuffle grows with their number.
    """
    sketches = stored_sketches(sk.customer_sketches(inputs.feed_months(spark, root, presets.LOANS)), "customer-sketches")
    return sk.frequent_customers(sketches, min_share)


def ledger_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Months missing strictly inside each loan's ledger history.

    Each row looks back at the loan's previous month with ``lag`` and emits
    only the months in between, so no calendar is joined.
    """
    w = Window.partitionBy(LOAN).orderBy(SNAP)
    df = inputs.latest_ledger(spark, root, columns=[]).select(LOAN, SNAP).withColumn("prev", F.lag(SNAP).over(w))
    gaps = df.where(F.col("prev").isNotNull() & (F.add_months(F.col("prev"), 1) < F.col(SNAP)))
    missing = F.sequence(F.add_months(F.col("prev"), 1), F.add_months(F.col(SNAP), -1), F.expr("interval 1 month"))
    return gaps.select(LOAN, F.explode(missing).alias("missing_month"))


def undefined_dpd_report(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows whose days past due are undefined or that can never be labelled."""
    df = inputs.latest_ledger(spark, root, columns=DELINQUENCY_INPUTS)
    overdue, due = F.col("overdue_amt"), F.col("due_amt")
    reasons = F.array(
        F.when((overdue > 0) & (due.isNull() | (due == 0)), F.lit("overdue_without_due")),
        F.when(F.col("installment_num").isNull(), F.lit("missing_installment")),
        F.when(overdue < 0, F.lit("negative_overdue")),
    )
    out = df.select(LOAN, SNAP, F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"), "overdue_amt", "due_amt")
    return out
