"""Feature-store operators: financial, attribute and clickstream features.

The point-in-time clickstream history is one cumulative window per
customer ordered by snapshot, so a whole range of months is computed in a
single pass instead of re-aggregating the history once per month. The
feature store joins attributes and clickstream to the financial rows of the
same customer and month (left joins: financial rows drive).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart import presets
from lendmart.functions import features as fx
from lendmart.operators.contracts import Contract, conform_types

_KEY = [presets.CUSTOMER_COL, presets.SNAPSHOT_COL]

FINANCIAL_TEXT_INPUTS = ("Credit_History_Age", "Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour")


def financial_encodings(df: DataFrame) -> dict:
    """The credit-history, category-code and ratio features of cleaned financial rows."""
    pb = F.col("Payment_Behaviour")
    return {
        "credit_history_months": fx.duration_to_months(F.col("Credit_History_Age")),
        "credit_mix_encoded": fx.map_codes(F.col("Credit_Mix"), presets.CREDIT_MIX_CODES),
        "payment_of_min_amount_encoded": fx.map_codes(F.col("Payment_of_Min_Amount"), presets.MIN_PAYMENT_CODES),
        "pb_spend_level": fx.prefix_code(pb, presets.SPEND_LEVEL_PREFIXES),
        "pb_payment_value_level": fx.keyword_code(pb, presets.PAYMENT_VALUE_KEYWORDS),
        "debt_to_income_ratio": fx.guarded_ratio(F.col("Outstanding_Debt"), F.col("Annual_Income")),
        "emi_to_income_ratio": fx.guarded_ratio(F.col("Total_EMI_per_month"), F.col("Monthly_Inhand_Salary")),
    }


def financial_features(df: DataFrame) -> DataFrame:
    """Financial part of the feature store; drops the four text columns it encodes."""
    return (
        df.withColumns(financial_encodings(df))
        .withColumn("Type_of_Loan", fx.normalize_list(F.col("Type_of_Loan")))
        .drop(*FINANCIAL_TEXT_INPUTS)
    )


def attribute_features(df: DataFrame) -> DataFrame:
    """Attribute part of the feature store: no personal identifiers, plus the age group."""
    return df.drop("Name", "SSN").withColumn("age_group", fx.age_group(F.col("Age")))


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def history_stats(
    df: DataFrame,
    cols: Sequence[str] = presets.CLICK_COLS,
    key: str = presets.CUSTOMER_COL,
    date_col: str = presets.SNAPSHOT_COL,
) -> DataFrame:
    """Add ``<c>_mean`` and ``<c>_std`` over each row's history, as floats.

    NULLs are skipped; the sample deviation is NULL with fewer than two
    values. Rows with a NULL key have no history. All statistics share one
    window (every row of the key dated on or before the current row), so
    Spark evaluates them in one sort and one pass. The forty expressions are
    stated as one SQL statement.
    """
    k, d = _q(key), _q(date_col)
    stats = [
        f"CAST(CASE WHEN {k} IS NOT NULL THEN {fn}({_q(c)}) OVER history END AS FLOAT) AS {_q(c + suffix)}"
        for fn, suffix in (("avg", "_mean"), ("stddev_samp", "_std"))
        for c in cols
    ]
    window = f"PARTITION BY {k} ORDER BY {d} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    sql = f"SELECT *, {', '.join(stats)} FROM {{rows}} WINDOW history AS ({window})"
    return df.sparkSession.sql(sql, rows=df)


def dealt_by_customer(clickstream: DataFrame) -> DataFrame:
    """One row per customer and month, shuffled by customer for :func:`history_stats`.

    Without it the window shuffles the rows itself, by then with every counter twice: as it is and as a double.
    """
    return clickstream.repartition(F.col(presets.CUSTOMER_COL))


def clickstream_features(df: DataFrame, cols: Sequence[str] = presets.CLICK_COLS) -> DataFrame:
    """Current values, row totals and point-in-time history of cleaned clickstream rows."""
    return history_stats(df.withColumns(fx.row_totals(cols)), cols)


def history_long(stats: DataFrame, cols: Sequence[str] = presets.CLICK_COLS) -> DataFrame:
    """One row per row of ``history_stats`` and feature: value, history mean and deviation."""
    entries = ", ".join(f"'{c}', CAST({_q(c)} AS FLOAT), {_q(c + '_mean')}, {_q(c + '_std')}" for c in cols)
    stacked = f"stack({len(cols)}, {entries}) AS (feature, value, history_mean, history_std)"
    return stats.selectExpr(*[_q(c) for c in _KEY], stacked)


def version_history(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Versions of each customer's ``columns``, with the dates from and to which they hold.

    NULL means not delivered, so the newest value so far goes on. ``rows``
    has one row per customer and snapshot; rows without a customer form one history.
    """
    seen = Window.partitionBy(presets.CUSTOMER_COL).orderBy(presets.SNAPSHOT_COL)
    state = rows.select(*_KEY, *[F.last(c, ignorenulls=True).over(seen).alias(c) for c in columns])
    values = F.struct(*columns)
    # Structs compare field by field, NULL equal to NULL.
    begins = F.lag(values).over(seen).isNull() | (F.lag(values).over(seen) != values)
    versions = state.withColumn("_begins", begins).where("_begins")
    return versions.select(
        presets.CUSTOMER_COL,
        F.col(presets.SNAPSHOT_COL).alias("valid_from"),
        F.lead(presets.SNAPSHOT_COL).over(seen).alias("valid_to"),
        *columns,
    )


def features_long(store: DataFrame, keys: Sequence[str] = _KEY) -> DataFrame:
    """One row per row and feature (each column beside ``keys``); text fills text_value, all else number_value."""
    features = [(name, kind == "string") for name, kind in store.dtypes if name not in keys]
    entries = ", ".join(
        f"'{c}', {f'CAST(NULL AS DOUBLE), {_q(c)}' if text else f'CAST({_q(c)} AS DOUBLE), CAST(NULL AS STRING)'}" for c, text in features
    )
    return store.selectExpr(*[_q(c) for c in keys], f"stack({len(features)}, {entries}) AS (feature, number_value, text_value)")


def join_month(rows: DataFrame, monthly: DataFrame, by_customer: bool) -> DataFrame:
    """Left join with the row that ``monthly``, one row per customer and month, has for the same customer and month.

    ``by_customer`` suits tables that lie by customer already, as history statistics do: they aren't shuffled again. The
    dates are then compared by their difference, which is no join key. A customer has one row per month at most.
    """
    if not by_customer:
        return rows.join(monthly, _KEY, "left")
    other = monthly.withColumnsRenamed({presets.CUSTOMER_COL: "_customer", presets.SNAPSHOT_COL: "_month"})
    same = (F.col(presets.CUSTOMER_COL) == F.col("_customer")) & (F.datediff(presets.SNAPSHOT_COL, "_month") == 0)
    return rows.join(other, same, "left").drop("_customer", "_month")


def feature_store(
    financials: DataFrame,
    attributes: DataFrame,
    clickstream: DataFrame,
    contract: Contract,
) -> DataFrame:
    """The point-in-time feature store: one row per cleaned financial row.

    ``attributes`` and ``clickstream`` are the cleaned (one row per key)
    tables; ``clickstream`` must hold the full history up to the latest
    wanted month, since each row's statistics cover all earlier months.
    """
    return assemble_features(financials, attributes, history_stats(clickstream), contract, by_customer=True)


def assemble_features(
    financials: DataFrame, attributes: DataFrame, clickstream: DataFrame, contract: Contract, by_customer: bool = False
) -> DataFrame:
    """The feature store of cleaned rows, ``clickstream`` with its history statistics (see :func:`history_stats`).

    For ``by_customer`` see :func:`join_month`.

    The result is projected to the contract's columns, in contract order.
    """
    fin = financial_features(financials)
    attr = attribute_features(attributes).select(*_KEY, "Age", "Occupation", "age_group")
    stat_cols = [f"{c}_mean" for c in presets.CLICK_COLS] + [f"{c}_std" for c in presets.CLICK_COLS]
    clicks = clickstream.select(*_KEY, *presets.CLICK_COLS, *stat_cols)
    joined = join_month(join_month(fin, attr, by_customer), clicks.withColumn("_has_clicks", F.lit(True)), by_customer)
    # Row totals are added after the joins, only where a clickstream row
    # matched: the same values as computing them on the clickstream side, but
    # with a plan Catalyst's constraint inference handles in linear time.
    totals = {name: F.when(F.col("_has_clicks"), expr) for name, expr in fx.row_totals().items()}
    return conform_types(joined.withColumns(totals), contract, keep_undeclared=False)
