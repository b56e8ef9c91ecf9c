"""Row-level delinquency of the loan ledger and the default labels built on it.

Every column here depends on its own row only: these operators add a
projection (and a filter for labels) and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart import presets
from lendmart.functions import delinquency as dq

LABEL_COLUMNS = ("loan_id", "Customer_ID", "label", "label_def", "snapshot_date")


def with_delinquency(df: DataFrame) -> DataFrame:
    """Add ``mob``, ``installments_missed``, ``first_missed_date`` and ``dpd``.

    Amounts are used as stored (32-bit in silver) and divided in double.
    """
    snap = F.col(presets.SNAPSHOT_COL)
    missed = dq.installments_missed(F.col("overdue_amt"), F.col("due_amt"))
    first = dq.first_missed_date(snap, F.col("installments_missed"))
    return (
        df.withColumns({"mob": dq.months_on_book(F.col("installment_num")), "installments_missed": missed})
        .withColumn("first_missed_date", first)
        .withColumn("dpd", dq.days_past_due(F.col("overdue_amt"), snap, F.col("first_missed_date")))
    )


def label_rows(df: DataFrame, dpd: int | Column, mob: int | Column) -> DataFrame:
    """Label the rows at exactly ``mob`` months on book; NULL months on book never match.

    ``df`` must carry ``dpd`` and ``mob`` (see :func:`with_delinquency`).
    """
    mob_c = mob if isinstance(mob, Column) else F.lit(mob)
    return df.where(F.col("mob") == mob_c).withColumns(
        {"label": dq.default_label(F.col("dpd"), dpd), "label_def": dq.label_definition(dpd, mob)}
    )


def label_store_rows(ledger: DataFrame, dpd: int = presets.DEFAULT_DPD, mob: int = presets.DEFAULT_MOB) -> DataFrame:
    """The five label-store columns for one label definition, in contract order."""
    labelled = label_rows(with_delinquency(ledger), dpd, mob)
    return labelled.select(
        "loan_id",
        "Customer_ID",
        F.col("label").cast("int").alias("label"),
        F.col("label_def").cast("string").alias("label_def"),
        F.col("snapshot_date").cast("date").alias("snapshot_date"),
    )
