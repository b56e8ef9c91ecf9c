"""Customer tables against plain Python over the same silver rows, and on small made-up rows."""

import datetime as dt
import math

import pytest

from lendmart import presets
from lendmart.operators.features import version_history
from lendmart.plans import customers, ingest, inputs, layers
from tests.conftest import data_dir, rows_equal

JAN, FEB, MAR, APR = (dt.date(2023, m, 1) for m in range(1, 5))


def _rank(value):
    """Ascending, NaN after numbers, NULL last."""
    if value is None:
        return (2,)
    return (1,) if isinstance(value, float) and math.isnan(value) else (0, value)


@pytest.mark.parametrize("table", [presets.FINANCIALS, presets.ATTRIBUTES, presets.CLICKSTREAM])
def test_the_copy_that_sorts_first_survives(spark, table):
    folder = data_dir("odd")
    contract = layers.silver_contract(layers.contracts_from(spark, folder), table)
    rows = layers.clean_feed(inputs.feed_months(spark, folder, table), table, contract).select(*contract.names).collect()
    want = {}
    for r in sorted(rows, key=lambda r: [_rank(v) for v in r]):
        want.setdefault((r["Customer_ID"], r["snapshot_date"]), r)
    assert len(want) < len(rows)
    rows_equal(inputs.silver_rows(spark, folder, table).select(*contract.names).collect(), want.values())


def test_versions_carry_values_on_and_return_as_new_ones(spark):
    # Made-up customers.
    rows = [("C1", JAN, None, 30), ("C1", FEB, "Ann", None), ("C1", MAR, "Bo", 30), ("C1", APR, "Ann", 30), ("C2", JAN, None, None), ("C2", FEB, None, None)]
    got = version_history(spark.createDataFrame(rows, "Customer_ID string, snapshot_date date, Name string, Age int"), ["Name", "Age"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [("C1", JAN, FEB, None, 30), ("C1", FEB, MAR, "Ann", 30), ("C1", MAR, APR, "Bo", 30), ("C1", APR, None, "Ann", 30), ("C2", JAN, None, None, None)],
        key=str,
    )


def test_loans_take_the_newest_features_of_their_customer(spark):
    loans = spark.createDataFrame([("L1", "C1", 6, 0), ("L2", "C1", 3, None), ("L3", None, 1, 0), ("L4", "C9", 1, 0)], "loan_id string, Customer_ID string, mob int, dpd int")
    store = spark.createDataFrame([("C1", JAN, 1.0), ("C1", FEB, None), (None, FEB, 5.0)], "Customer_ID string, snapshot_date date, income double")
    got = {r["loan_id"]: (r["feature_date"], r["income"]) for r in customers.score_ready(loans, store).collect()}
    assert got == {"L1": (FEB, None), "L2": (FEB, None), "L3": (None, None), "L4": (None, None)}


def test_undated_silver_counts_every_row_and_key(spark):
    folder = data_dir("odd")
    got = {r["table_name"]: (r["rows_in"], r["rows_out"], r["dropped"]) for r in ingest.silver_all_dates(spark, folder).collect()}
    for table, keys in presets.FEED_KEYS.items():
        feed = inputs.raw_feed(spark, folder, table)
        rows, distinct = feed.count(), feed.select(*keys).distinct().count()
        assert got.pop(table) == (rows, distinct, rows - distinct)
    assert not got
