"""Delinquency, labels and feature encoders on hand-made rows with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendmart import presets
from lendmart.functions import features as fx
from lendmart.operators import features as feat
from lendmart.operators import snapshots
from lendmart.operators.delinquency import label_store_rows, with_delinquency
from lendmart.plans import layers
from tests.conftest import data_dir

LEDGER = "loan_id string, snapshot_date date, Customer_ID string, installment_num int, due_amt float, overdue_amt float"

# (snapshot, due, overdue) -> (missed, first missed, dpd, label) at 30 days.
CASES = [
    ("2023-07-01", 1000.0, 0.0, 0, None, 0, 0),
    ("2023-07-01", 1000.0, 1000.0, 1, "2023-06-01", 30, 1),
    ("2023-07-01", 1000.0, 1.0, 1, "2023-06-01", 30, 1),
    ("2023-07-01", 1000.0, 2500.0, 3, "2023-04-01", 91, 1),
    ("2023-03-01", 1000.0, 1000.0, 1, "2023-02-01", 28, 0),
    ("2024-03-01", 1000.0, 1000.0, 1, "2024-02-01", 29, 0),
    ("2023-07-01", 0.0, 500.0, 0, None, None, 0),
    ("2023-07-01", None, 500.0, 0, None, None, 0),
    ("2023-07-01", 1000.0, None, 0, None, 0, 0),
    ("2023-07-01", 1000.0, -1500.0, -1, None, 0, 0),
]


def _ledger(spark, installment=6):
    rows = [
        (f"L{i}", dt.date.fromisoformat(s), f"C{i}", installment, due, over)
        for i, (s, due, over, *_) in enumerate(CASES)
    ]
    return spark.createDataFrame(rows, LEDGER)


def test_delinquency_and_labels(spark):
    got = {r["loan_id"]: r for r in with_delinquency(_ledger(spark)).collect()}
    labels = {r["loan_id"]: r["label"] for r in label_store_rows(_ledger(spark)).collect()}
    for i, (_, _, _, missed, first, dpd, label) in enumerate(CASES):
        row = got[f"L{i}"]
        assert row["installments_missed"] == missed
        assert row["first_missed_date"] == (dt.date.fromisoformat(first) if first else None)
        assert row["dpd"] == dpd
        assert labels[f"L{i}"] == label


def test_only_the_exact_month_on_book_is_labelled(spark):
    for mob in (5, 7, None):
        assert label_store_rows(_ledger(spark, installment=mob)).count() == 0
    first = label_store_rows(_ledger(spark)).first()
    assert first["label_def"] == "30dpd_6mob"


def test_month_starts():
    assert snapshots.month_starts("2023-11-15", "2024-01-01") == [dt.date(2023, 11, 1), dt.date(2023, 12, 1), dt.date(2024, 1, 1)]
    assert snapshots.month_starts("2023-03-01", "2023-01-01") == []


def test_month_calendar_matches_month_starts(spark):
    got = [r[0] for r in snapshots.month_calendar(spark, "2023-01-15", "2024-12-01").orderBy(presets.SNAPSHOT_COL).collect()]
    assert got == snapshots.month_starts("2023-01-15", "2024-12-01")
    assert snapshots.month_calendar(spark, "2023-03-01", "2023-01-01").count() == 0


def _one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_duration_to_months(spark):
    values = ["10 Years and 9 Months", "7 Months", "1 Year and 2 Months", "NA", None, "2 Years"]
    got = [r[0] for r in _one_column(spark, values).select(fx.duration_to_months(F.col("x"))).collect()]
    assert got == [129, 7, 2, 0, None, 24]


def test_encoders(spark):
    df = _one_column(spark, ["Bad", "Standard", "Good", "good", None])
    assert [r[0] for r in df.select(fx.map_codes(F.col("x"), presets.CREDIT_MIX_CODES)).collect()] == [0, 1, 2, None, None]
    pb = _one_column(spark, ["High_spent_Medium_value_payments", "Low_spent_Large_value_payments", "Low_spent_Small_value_payments", None])
    spend = [r[0] for r in pb.select(fx.prefix_code(F.col("x"), presets.SPEND_LEVEL_PREFIXES)).collect()]
    value = [r[0] for r in pb.select(fx.keyword_code(F.col("x"), presets.PAYMENT_VALUE_KEYWORDS)).collect()]
    assert spend == [1, 0, 0, None]
    assert value == [1, 2, 0, None]


def test_normalize_list(spark):
    values = ["Auto Loan, Student Loan, and Payday Loan", "Auto Loan and Auto Loan", "Not Specified", None, " Home and  Land "]
    got = [r[0] for r in _one_column(spark, values).select(fx.normalize_list(F.col("x"))).collect()]
    assert got == ["Auto Loan, Student Loan, Payday Loan", "Auto Loan, Auto Loan", "Not Specified", None, "Home, Land"]


def test_ratios(spark):
    df = spark.createDataFrame([(500.0, 2000.0), (1.0, 0.0), (1.0, -1.0), (1.0, None), (None, 5.0)], "a float, b float")
    got = [r[0] for r in df.select(fx.guarded_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [0.25, None, None, None, None]


def test_age_group(spark):
    df = _one_column(spark, [25, 26, 35, 36, 45, 46, 55, 56, None], "int")
    assert [r[0] for r in df.select(fx.age_group(F.col("x"))).collect()] == [0, 1, 1, 2, 2, 3, 3, 4, 4]


def test_row_totals(spark):
    cols = list(presets.CLICK_COLS)
    rows = [tuple([10.0, 30.0] + [None] * 18), tuple([None] * 20)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} float" for c in cols))
    got = df.select(*fx.row_totals().values()).collect()
    assert [tuple(r) for r in got] == [(40.0, 2.0), (0.0, 0.0)]


CLICKS = "Customer_ID string, snapshot_date date, " + ", ".join(f"{c} float" for c in presets.CLICK_COLS)


def _clicks(spark, rows):
    full = [(c, d, v) + tuple([1.0] * 19) for c, d, v in rows]
    return spark.createDataFrame(full, CLICKS)


def test_history_statistics(spark):
    months = [dt.date(2023, m, 1) for m in (1, 2, 3, 4)]
    df = _clicks(spark, [("C1", m, v) for m, v in zip(months, [10.0, None, 20.0, 30.0])] + [(None, months[0], 5.0)])
    got = feat.history_stats(df).where(F.col("Customer_ID") == "C1").orderBy("snapshot_date").collect()
    assert [r["fe_1_mean"] for r in got] == [10.0, 10.0, 15.0, 20.0]
    stds = [r["fe_1_std"] for r in got]
    assert stds[:2] == [None, None] and stds[2] == pytest.approx(7.0711, rel=1e-4) and stds[3] == pytest.approx(10.0)
    null_row = feat.history_stats(df).where(F.col("Customer_ID").isNull()).first()
    assert null_row["fe_1_mean"] is None


def test_feature_store_joins(spark):
    contracts = layers.contracts_from(spark, data_dir())
    contract = layers.gold_contract(contracts, presets.FEATURE_STORE)
    fin_schema = layers.silver_contract(contracts, presets.FINANCIALS).schema
    attr_schema = layers.silver_contract(contracts, presets.ATTRIBUTES).schema
    jan, feb = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    fin_rows = [{f: None for f in fin_schema.fieldNames()} | {"Customer_ID": c, "snapshot_date": feb} for c in ("C1", "C2")]
    fin = spark.createDataFrame([tuple(r.values()) for r in fin_rows], fin_schema)
    # Made-up attribute row for the test.
    attr = spark.createDataFrame([("C2", feb, "Ann", 30, None, "Teacher")], attr_schema)
    clicks = _clicks(spark, [("C1", jan, 3.0)])
    out = {r["Customer_ID"]: r for r in feat.feature_store(fin, attr, clicks, contract).collect()}
    assert len(out) == 2 and len(out["C1"]) == 90
    assert out["C1"]["age_group"] is None and out["C2"]["age_group"] == 1
    assert out["C1"]["fe_1"] is None and out["C1"]["fe_sum"] is None and out["C1"]["fe_1_mean"] is None
