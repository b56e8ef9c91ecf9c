"""Silver tables, customer dimension, scoring table and conformance of a few literal feed rows."""

import datetime as dt
import shutil

import pytest

from lendmart import presets
from lendmart.plans import customers, ingest
from tests.conftest import data_dir, rows_equal

JAN, FEB, NOV, DEC = dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2024, 11, 1), dt.date(2024, 12, 1)
MID = dt.date(2023, 1, 15)
SENT = dt.datetime(2024, 12, 2)


def _financial(customer, day, **values):
    """A row of made-up plain values, some replaced."""
    row = dict(
        Customer_ID=customer, Annual_Income="1200.5_", Monthly_Inhand_Salary=100.0, Num_Bank_Accounts=2, Num_Credit_Card=21, Interest_Rate=5, Num_of_Loan="3_",
        Type_of_Loan="Auto Loan, and Payday Loan", Delay_from_due_date=-1, Num_of_Delayed_Payment="366", Changed_Credit_Limit="_", Num_Credit_Inquiries=4,
        Credit_Mix="_", Outstanding_Debt="600.25", Credit_Utilization_Ratio=30.0, Credit_History_Age="1 Years and 2 Months", Payment_of_Min_Amount="Yes",
        Total_EMI_per_month=0.0, Amount_invested_monthly="__10000__", Payment_Behaviour="!@9#%8", Monthly_Balance="80.5_", snapshot_date=day,
    )
    return tuple((row | values).values())


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("feeds")
    clicks = lambda c, day, first: (c, first, None, *[1] * 18, day)
    loan = lambda name, day, customer, number, overdue: (name, day, customer, JAN, 24, number, 1000.0, 100.0, 0.0, overdue, 900.0, SENT)
    rows = {
        presets.ATTRIBUTES: [
            ("A", " Ada ", "34_", "123-45-6789", "_______", JAN), ("A", " Ada ", "34_", "123-45-6789", "_______", JAN), ("A", "Ada", "-5", "junk", "Pilot", FEB),
            ("A", "Eve", "1", None, None, MID), ("B", "Bo", "101", None, None, DEC),
        ],
        presets.FINANCIALS: [_financial("A", JAN), _financial("A", NOV, Num_Bank_Accounts=9), _financial("A", NOV, Num_Bank_Accounts=7), _financial("B", MID)],
        presets.CLICKSTREAM: [clicks("A", JAN, 10), clicks("A", NOV, 20), clicks("A", NOV, 30), clicks(None, JAN, 5), clicks("A", MID, 7)],
        presets.LOANS: [loan("L1", DEC, "A", 23, 150.0), loan("L2", DEC, "B", 1, 0.0), loan("L3", DEC, None, 2, 0.0), loan("L4", NOV, "A", 2, 0.0)],
    }
    for table, content in rows.items():
        spark.createDataFrame(content, presets.RAW_SCHEMAS[table]).write.parquet(str(folder / f"{table}.parquet"))
    shutil.copy(f"{data_dir('sf0.001')}/column_contracts.parquet", folder)
    return str(folder)


def test_silver_attributes(spark, root):
    got = ingest.silver_refine_attributes(spark, root).select("Customer_ID", "Name", "Age", "SSN", "Occupation", "snapshot_date")
    rows_equal(got.collect(), [("A", "Ada", 34, "123-45-6789", None, JAN), ("A", "Ada", None, None, "Pilot", FEB), ("B", "Bo", None, None, None, DEC)])


def test_silver_financials(spark, root):
    rows = ingest.silver_refine_financials(spark, root).collect()
    assert sorted((r["Customer_ID"], r["snapshot_date"], r["Num_Bank_Accounts"]) for r in rows) == [("A", JAN, 2), ("A", NOV, 7)]
    first = next(r for r in rows if r["snapshot_date"] == JAN).asDict()
    want = dict(Annual_Income=1200.5, Num_Credit_Card=None, Num_of_Loan=3, Delay_from_due_date=None, Num_of_Delayed_Payment=None, Changed_Credit_Limit=None)
    want |= dict(Credit_Mix=None, Total_EMI_per_month=None, Amount_invested_monthly=None, Payment_Behaviour=None, Monthly_Balance=80.5, Outstanding_Debt=600.25)
    assert {name: first[name] for name in want} == want


def test_silver_clickstream(spark, root):
    rows = ingest.silver_refine_clickstream(spark, root).select("Customer_ID", "fe_1", "fe_2", "fe_20", "snapshot_date").collect()
    rows_equal(rows, [("A", 10.0, None, 1.0, JAN), ("A", 20.0, None, 1.0, NOV), (None, 5.0, None, 1.0, JAN)])


def test_customer_dimension(spark, root):
    got = customers.customer_attribute_history(spark, root).select("Customer_ID", "valid_from", "valid_to", "Name", "Age", "SSN", "Occupation").collect()
    want = [("A", JAN, FEB, "Ada", 34, "123-45-6789", None), ("A", FEB, None, "Ada", 34, "123-45-6789", "Pilot"), ("B", DEC, None, "Bo", None, None, None)]
    rows_equal(got, want)


def test_scoring_table(spark, root):
    rows = customers.live_loan_features(spark, root).where("feature IN ('Num_Bank_Accounts', 'fe_1_mean')").collect()
    got = {(r["loan_id"], r["feature"]): (r["Customer_ID"], r["mob"], r["dpd"], r["feature_date"], r["number_value"]) for r in rows}
    assert got == {
        ("L1", "Num_Bank_Accounts"): ("A", 23, 61, NOV, 7.0), ("L1", "fe_1_mean"): ("A", 23, 61, NOV, 15.0),
        ("L2", "Num_Bank_Accounts"): ("B", 1, 0, None, None), ("L2", "fe_1_mean"): ("B", 1, 0, None, None),
        ("L3", "Num_Bank_Accounts"): (None, 2, 0, None, None), ("L3", "fe_1_mean"): (None, 2, 0, None, None),
    }


def test_feature_store_of_all_dates(spark, root):
    rows = customers.feature_store_all_dates(spark, root).where("feature IN ('Num_Bank_Accounts', 'fe_1_mean')").collect()
    got = {(r["Customer_ID"], r["snapshot_date"], r["feature"]): r["number_value"] for r in rows}
    assert got == {
        ("A", JAN, "Num_Bank_Accounts"): 2, ("A", JAN, "fe_1_mean"): 10, ("A", NOV, "Num_Bank_Accounts"): 7,
        ("A", NOV, "fe_1_mean"): pytest.approx(37 / 3), ("B", MID, "Num_Bank_Accounts"): 2, ("B", MID, "fe_1_mean"): None,
    }
