"""Scalar feature encoders of the feature store.

Every encoder is a built-in expression. String matching is exact and
case-sensitive; values outside a mapping, and NULL, give NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendmart import presets
from lendmart.functions.parsing import try_cast


def duration_to_months(text: Column) -> Column:
    """12 x the digits before the first ' Years' plus the digits before the first ' Months'.

    A missing part counts as 0, so text without either gives 0; NULL stays NULL.
    """
    years = F.coalesce(try_cast(F.regexp_extract(text, r"(\d+) Years", 1), "int"), F.lit(0))
    months = F.coalesce(try_cast(F.regexp_extract(text, r"(\d+) Months", 1), "int"), F.lit(0))
    return F.when(text.isNotNull(), F.try_add(F.try_multiply(years, F.lit(12)), months))


def map_codes(c: Column, codes: Mapping[str, int]) -> Column:
    """Integer code of an exact category match; anything else is NULL."""
    expr = None
    for value, code in codes.items():
        cond = c == F.lit(value)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.cast("int")


def prefix_code(c: Column, prefixes: Sequence[tuple[str, int]]) -> Column:
    """Code of the first prefix the text starts with."""
    expr = None
    for prefix, code in prefixes:
        cond = c.startswith(prefix)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.cast("int")


def keyword_code(c: Column, keywords: Sequence[tuple[str, int]]) -> Column:
    """Code of the first keyword the text contains."""
    expr = None
    for word, code in keywords:
        cond = c.contains(word)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.cast("int")


def normalize_list(text: Column, pattern: str = presets.LOAN_LIST_AND_PATTERN) -> Column:
    """Rewrite each 'and' separator to ', ' and trim spaces; items are kept as they are."""
    return F.trim(F.regexp_replace(text, pattern, ", "))


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator in double, narrowed to float; NULL unless denominator > 0."""
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return F.when(denominator > 0, ratio).cast("float")


def bucket_by_upper_bounds(value: Column, upper_bounds: Sequence[int], other: int) -> Column:
    """Index of the first bound the value is below; ``other`` otherwise, including NULL."""
    expr = None
    for i, bound in enumerate(upper_bounds):
        cond = value < F.lit(bound)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(other)).cast("int")


def age_group(age: Column) -> Column:
    """Age group 0-3 by decade from 26; 4 for older, invalid or missing ages."""
    return bucket_by_upper_bounds(age, presets.AGE_GROUP_UPPER_BOUNDS, presets.AGE_GROUP_OTHER)


def row_sum(cols: Sequence[str]) -> Column:
    """Sum of the columns in double, left to right, NULL counted as 0.

    A single ``aggregate`` over an array keeps the plan small: an expression
    tree of one addition per column, referenced by two outputs, makes
    Catalyst's constraint inference grow combinatorially.
    """
    values = F.array(*[F.col(c).cast("double") for c in cols])
    return F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))


def row_totals(cols: Sequence[str] = presets.CLICK_COLS) -> dict[str, Column]:
    """``fe_sum`` and ``fe_mean``: the row sum and the sum over the column count, as floats."""
    total = row_sum(cols)
    return {"fe_sum": total.cast("float"), "fe_mean": (total / F.lit(float(len(cols)))).cast("float")}
