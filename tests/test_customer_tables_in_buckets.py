"""Customer tables stored in buckets: the same features as from the feeds, joined without a shuffle."""

from lendmart import presets
from lendmart.plans import customer_tables, customers, inputs, layers
from tests.conftest import data_dir, rows_equal


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_join_without_a_shuffle(spark, tmp_path):
    root = data_dir("sf0.001")
    contracts = layers.contracts_from(spark, root)
    contract = layers.gold_contract(contracts, presets.FEATURE_STORE)
    silver = [inputs.silver_rows(spark, root, table, contracts) for table in customer_tables.TABLES]
    customer_tables.store_tables(*silver, "bucket_test", str(tmp_path / "tables"), buckets=6)
    for table in customer_tables.TABLES:
        assert len(list((tmp_path / "tables" / table).glob("*.parquet"))) <= 6
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # Large inputs don't fit a broadcast.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        stored = customer_tables.stored_features(spark, "bucket_test", contract)
        assert _plan(stored).count("SortMergeJoin") == 2 and "Exchange" not in _plan(stored)
        assert "Exchange" in _plan(customers.feature_store_plan(spark, root, contracts))
        rows_equal(stored.collect(), customers.feature_store_plan(spark, root, contracts).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_the_report_equals_the_feature_store(spark):
    root = data_dir("sf0.001")
    rows_equal(customer_tables.feature_store_bucketed(spark, root).collect(), customers.feature_store_rows(spark, root).collect())
