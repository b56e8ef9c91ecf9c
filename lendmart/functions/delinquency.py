"""Months on book, missed instalments, days past due and default labels.

All expressions are built-ins, so they stay inside whole-stage codegen and
need no shuffle: a loan-month's delinquency depends on that row only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendmart import presets
from lendmart.functions.parsing import try_cast

# The date type reaches back this many months. Loans that missed more, or more than an int
# counts, stay at the bound: they are as far past due as can be written down.
_MAX_MONTHS = 12 * 5_000_000
_MAX_INT = 2**31 - 1


def months_on_book(installment_num: Column) -> Column:
    """Months on book: the instalment number of the row."""
    return try_cast(installment_num, "int")


def installments_missed(overdue_amt: Column, due_amt: Column) -> Column:
    """Overdue over due, divided in double and rounded up.

    0 when either amount is NULL or the due amount is 0.
    """
    ratio = F.try_divide(overdue_amt.cast("double"), due_amt.cast("double"))
    bounded = F.greatest(F.lit(-float(_MAX_INT)), F.least(F.lit(float(_MAX_INT)), ratio))
    return F.when(ratio.isNotNull(), F.ceil(bounded).cast("int")).otherwise(F.lit(0))


def first_missed_date(snapshot_date: Column, missed: Column) -> Column:
    """The snapshot moved back ``missed`` calendar months, when that is above 0."""
    return F.when(missed > 0, F.add_months(snapshot_date, -F.least(missed, F.lit(_MAX_MONTHS))))


def days_past_due(overdue_amt: Column, snapshot_date: Column, first_missed: Column) -> Column:
    """Days from the first missed date to the snapshot when money is overdue, else 0."""
    return F.when(overdue_amt > 0, F.datediff(snapshot_date, first_missed)).otherwise(F.lit(0))


def default_label(dpd: Column, threshold: int | Column) -> Column:
    """1 when days past due reach the threshold; 0 otherwise, also for NULL."""
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return F.when(dpd >= t, F.lit(1)).otherwise(F.lit(0))


def label_definition(dpd: int | Column, mob: int | Column) -> Column:
    """Name of a label definition, such as ``30dpd_6mob``."""
    d = dpd if isinstance(dpd, Column) else F.lit(dpd)
    m = mob if isinstance(mob, Column) else F.lit(mob)
    return F.concat(d.cast("string"), F.lit("dpd_"), m.cast("string"), F.lit("mob"))


def dpd_bucket(dpd: Column, buckets=presets.DPD_BUCKETS, unknown: str = presets.DPD_UNKNOWN_BUCKET) -> Column:
    """Name of the days-past-due bucket of ``dpd``; NULL dpd is ``unknown``."""
    expr = None
    for name, lo, hi in buckets:
        cond = dpd >= F.lit(lo)
        if hi is not None:
            cond = cond & (dpd <= F.lit(hi))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.when(dpd.isNull(), F.lit(unknown))
