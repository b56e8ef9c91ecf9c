"""Column cleaning rules.

Each rule is a small, typed step ``(Column, DataType) -> (Column, DataType)``
so rules compose in order and numeric checks always see a parsed number,
whatever type the feed delivered. A bad value becomes NULL; rows are never
dropped. NULL in gives NULL out for every rule.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FloatType, IntegerType, NumericType, StringType

from lendmart import presets
from lendmart.functions.parsing import to_type

Step = Callable[[Column, DataType], tuple[Column, DataType]]


def _as_text(c: Column, t: DataType) -> Column:
    return c if isinstance(t, StringType) else c.cast("string")


def trim_spaces() -> Step:
    """Remove leading and trailing space characters; tabs and other blanks stay."""
    return lambda c, t: (F.trim(_as_text(c, t)), StringType())


def delete_underscores() -> Step:
    """Delete every underscore, wherever it is (a character translation, no regular expression)."""
    return lambda c, t: (F.translate(_as_text(c, t), "_", ""), StringType())


def parse_as(target: DataType) -> Step:
    """Parse leniently to ``target``; unparseable values become NULL."""
    return lambda c, t: (to_type(c, t, target), target)


def _numeric(c: Column, t: DataType, like: DataType) -> tuple[Column, DataType]:
    if isinstance(t, NumericType):
        return c, t
    return to_type(c, t, like), like


def null_outside(lo: float | None, hi: float | None, like: DataType = IntegerType()) -> Step:
    """NULL outside the inclusive range ``[lo, hi]``; no clamping.

    Text is parsed as ``like`` first, so ``'3_'`` is not a number here.
    """

    def step(c: Column, t: DataType) -> tuple[Column, DataType]:
        n, nt = _numeric(c, t, like)
        ok = F.lit(True)
        if lo is not None:
            ok = ok & (n >= F.lit(lo))
        if hi is not None:
            ok = ok & (n <= F.lit(hi))
        return F.when(ok, n), nt

    return step


def null_when_zero(like: DataType = FloatType()) -> Step:
    """NULL when the value equals zero."""

    def step(c: Column, t: DataType) -> tuple[Column, DataType]:
        n, nt = _numeric(c, t, like)
        return F.when(n != F.lit(0), n), nt

    return step


def keep_matching(pattern: str) -> Step:
    """Keep the text only when the whole value fits ``pattern``."""
    return lambda c, t: (F.when(_as_text(c, t).rlike(pattern), _as_text(c, t)), StringType())


def keep_listed(values: Sequence[str]) -> Step:
    """Keep the text only when it is exactly one of ``values`` (case-sensitive)."""
    return lambda c, t: (F.when(_as_text(c, t).isin(list(values)), _as_text(c, t)), StringType())


def null_placeholder() -> Step:
    """NULL when the text consists only of underscores (one or more)."""

    def step(c: Column, t: DataType) -> tuple[Column, DataType]:
        s = _as_text(c, t)
        only_underscores = (F.length(s) > 0) & (F.translate(s, "_", "") == F.lit(""))
        return F.when(~only_underscores, c), t

    return step


def null_wrapped_sentinel() -> Step:
    """NULL for a number wrapped in double underscores; else drop trailing underscores."""

    def step(c: Column, t: DataType) -> tuple[Column, DataType]:
        s = _as_text(c, t)
        return F.when(~s.rlike(presets.WRAPPED_SENTINEL_PATTERN), F.rtrim(s, F.lit("_"))), StringType()

    return step


@dataclass(frozen=True)
class ColumnRule:
    """The ordered cleaning steps of one column."""

    column: str
    steps: Sequence[Step]

    def apply(self, c: Column, t: DataType) -> tuple[Column, DataType]:
        for step in self.steps:
            c, t = step(c, t)
        return c, t


_INT = IntegerType()
_FLOAT = FloatType()

# Cleaning rules of the attribute feed, in order of application.
ATTRIBUTE_RULES = (
    ColumnRule("Name", [trim_spaces()]),
    ColumnRule("Age", [delete_underscores(), parse_as(_INT), null_outside(0, 100)]),
    ColumnRule("SSN", [keep_matching(presets.SSN_PATTERN)]),
    ColumnRule("Occupation", [null_placeholder()]),
)

# Cleaning rules of the financial feed, in order of application.
FINANCIAL_RULES = (
    ColumnRule("Annual_Income", [delete_underscores()]),
    ColumnRule("Num_Bank_Accounts", [null_outside(0, 20)]),
    ColumnRule("Num_Credit_Card", [null_outside(0, 20)]),
    ColumnRule("Interest_Rate", [null_outside(0, 100, _FLOAT)]),
    ColumnRule("Num_of_Loan", [delete_underscores(), parse_as(_INT), null_outside(0, 20)]),
    ColumnRule("Delay_from_due_date", [null_outside(0, None)]),
    ColumnRule("Num_of_Delayed_Payment", [delete_underscores(), parse_as(_INT), null_outside(0, 365)]),
    ColumnRule("Changed_Credit_Limit", [null_placeholder()]),
    ColumnRule("Credit_Mix", [null_placeholder()]),
    ColumnRule("Outstanding_Debt", [delete_underscores()]),
    ColumnRule("Total_EMI_per_month", [null_when_zero()]),
    ColumnRule("Amount_invested_monthly", [null_wrapped_sentinel()]),
    ColumnRule("Payment_Behaviour", [keep_listed(presets.PAYMENT_BEHAVIOURS)]),
    ColumnRule("Monthly_Balance", [null_wrapped_sentinel()]),
)

# Rule set registered per feed; feeds without rules pass unchanged.
FEED_RULES = {
    presets.ATTRIBUTES: ATTRIBUTE_RULES,
    presets.FINANCIALS: FINANCIAL_RULES,
    presets.LOANS: (),
    presets.CLICKSTREAM: (),
}
