"""Column rules and type contracts of the silver layer, on hand-made dirty rows."""

import datetime as dt

import pytest

from lendmart import presets
from lendmart.plans import layers
from tests.conftest import data_dir

D = dt.date(2023, 1, 1)


@pytest.fixture(scope="module")
def contracts(spark):
    return layers.contracts_from(spark, data_dir())


def _attributes(spark, rows):
    # Made-up names, ages and identity numbers for the test.
    full = [(f"CUS_{i}", name, age, ssn, occ, D) for i, (name, age, ssn, occ) in enumerate(rows)]
    return spark.createDataFrame(full, presets.RAW_SCHEMAS[presets.ATTRIBUTES])


def _clean_attributes(spark, contracts, rows):
    df = _attributes(spark, rows)
    out = layers.clean_feed(df, presets.ATTRIBUTES, layers.silver_contract(contracts, presets.ATTRIBUTES))
    return [r.asDict() for r in out.orderBy("Customer_ID").collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_age_rules(spark, contracts, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        ages = ["23_", "2_3", "23.0", "23.9", "0", "100", "-1", "101", "_", "x", None, " 42 ", "1e2", "99999999999"]
        got = [r["Age"] for r in _clean_attributes(spark, contracts, [("n", a, None, None) for a in ages])]
        want = {"23_": 23, "2_3": 23, "23.0": 23, "23.9": 23, "0": 0, "100": 100, " 42 ": 42}
        by_id = dict(zip([f"CUS_{i}" for i in range(len(ages))], ages))
        ordered = sorted(by_id)
        assert got == [want.get(by_id[k]) for k in ordered]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_name_ssn_occupation_rules(spark, contracts):
    rows = [
        ("  Ada ", "30", "000-12-3456", "_"),
        ("\tAda", "30", "000123456", "_____"),
        ("Zoë", "30", "#?!", "A_B"),
        ("x", "30", " 000-12-3456", None),
        ("y", "30", "000-12-3456\n", "Engineer"),
    ]
    got = _clean_attributes(spark, contracts, rows)
    assert [r["Name"] for r in got] == ["Ada", "\tAda", "Zoë", "x", "y"]
    assert [r["SSN"] for r in got] == ["000-12-3456", None, None, None, None]
    assert [r["Occupation"] for r in got] == [None, None, "A_B", None, "Engineer"]


def _financial_row(**values):
    base = {c.strip().split(" ")[0]: None for c in presets.RAW_SCHEMAS[presets.FINANCIALS].split(",")}
    base.update(Customer_ID="CUS_1", snapshot_date=D)
    base.update(values)
    return base


def _clean_financial(spark, contracts, column, inputs):
    from pyspark.sql import Row

    rows = [Row(**_financial_row(Customer_ID=f"CUS_{i:02d}", **{column: v})) for i, v in enumerate(inputs)]
    df = spark.createDataFrame(rows, presets.RAW_SCHEMAS[presets.FINANCIALS])
    out = layers.clean_feed(df, presets.FINANCIALS, layers.silver_contract(contracts, presets.FINANCIALS))
    return [r[column] for r in out.orderBy("Customer_ID").collect()]


@pytest.mark.parametrize(
    "column, inputs, expected",
    [
        ("Annual_Income", ["1200.5_", "__100__", "-5", "12_345.00", "_", "1e40"], [1200.5, 100.0, -5.0, 12345.0, None, None]),
        ("Outstanding_Debt", ["1200.5_", "__100__"], [1200.5, 100.0]),
        ("Num_Bank_Accounts", [0, 20, -1, 21], [0, 20, None, None]),
        ("Num_Credit_Card", [0, 20, -1, 21], [0, 20, None, None]),
        ("Interest_Rate", [0, 100, -1, 101], [0.0, 100.0, None, None]),
        ("Num_of_Loan", ["3_", "-100", "21", "0"], [3, None, None, 0]),
        ("Delay_from_due_date", [0, 9999, -1], [0, 9999, None]),
        ("Num_of_Delayed_Payment", ["365_", "-1", "366"], [365, None, None]),
        ("Changed_Credit_Limit", ["-2.5", "_", "2.5_", "___"], [-2.5, None, None, None]),
        ("Credit_Mix", ["_", "Good", "A_B"], [None, "Good", "A_B"]),
        ("Total_EMI_per_month", [0.0, -1.0, 12.5], [None, -1.0, 12.5]),
        ("Amount_invested_monthly", ["80.5_", "__100__", "__-3.5__", "_80.5"], [80.5, None, None, None]),
        ("Monthly_Balance", ["80.5_", "__100__", "NaN"], [80.5, None, None]),
        (
            "Payment_Behaviour",
            ["Low_spent_Large_value_payments", "low_spent_large_value_payments", "#?!"],
            ["Low_spent_Large_value_payments", None, None],
        ),
    ],
)
def test_financial_rules(spark, contracts, column, inputs, expected):
    got = _clean_financial(spark, contracts, column, inputs)
    assert got == pytest.approx(expected) if any(isinstance(e, float) for e in expected) else got == expected


def test_cleaning_keeps_every_row(spark):
    from lendmart.plans import customers

    folder = data_dir("odd")
    raw = spark.read.parquet(f"{folder}/features_financials.parquet").count()
    assert customers.clean_financials(spark, folder).count() == raw


def test_missing_declared_column_fails(spark, contracts):
    df = _attributes(spark, [("n", "1", None, None)]).drop("SSN")
    with pytest.raises(ValueError, match="SSN"):
        layers.clean_feed(df, presets.ATTRIBUTES, layers.silver_contract(contracts, presets.ATTRIBUTES))


def test_results_do_not_depend_on_ansi_mode(spark):
    from lendmart.plans import customers, ledger
    from tests.conftest import rows_equal

    folder = data_dir("odd")
    results = {}
    for ansi in ("false", "true"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            results[ansi] = [
                customers.clean_financials(spark, folder).collect(),
                customers.clean_attributes(spark, folder).collect(),
                ledger.loan_delinquency(spark, folder).collect(),
            ]
        finally:
            spark.conf.set("spark.sql.ansi.enabled", "true")
    for off, on in zip(results["false"], results["true"]):
        rows_equal(off, on)
