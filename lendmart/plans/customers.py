"""Customer-side jobs: cleaned feeds, feature pieces, the feature store and identity clusters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart import presets
from lendmart.functions import features as fx
from lendmart.operators import dedup
from lendmart.operators import features as feat
from lendmart.operators.delinquency import with_delinquency
from lendmart.operators.identity import connected_components
from lendmart.operators.skew import join_one_per_key
from lendmart.plans import inputs, layers
from lendmart.sources import storage

SNAP = presets.SNAPSHOT_COL
CUST = presets.CUSTOMER_COL
KEY = [CUST, SNAP]


def clean_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Every attribute row, cleaned and typed (repeats kept)."""
    return inputs.cleaned_rows(spark, root, presets.ATTRIBUTES).select(*KEY, "Name", "Age", "SSN", "Occupation")


def clean_financials(spark: SparkSession, root: str) -> DataFrame:
    """Every financial row, cleaned and typed (repeats kept), in contract order."""
    return inputs.cleaned_rows(spark, root, presets.FINANCIALS)


def _financials(spark: SparkSession, root: str) -> DataFrame:
    return inputs.cleaned_rows(spark, root, presets.FINANCIALS)


def credit_history_months(spark: SparkSession, root: str) -> DataFrame:
    df = _financials(spark, root)
    return df.select(*KEY, "Credit_History_Age", fx.duration_to_months(F.col("Credit_History_Age")).alias("credit_history_months"))


def financial_encodings(spark: SparkSession, root: str) -> DataFrame:
    df = _financials(spark, root)
    enc = feat.financial_encodings(df)
    codes = ["credit_mix_encoded", "payment_of_min_amount_encoded", "pb_spend_level", "pb_payment_value_level"]
    return df.select(
        *KEY, "Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour", *[enc[c].alias(c) for c in codes]
    )


def loan_type_normalize(spark: SparkSession, root: str) -> DataFrame:
    df = _financials(spark, root)
    return df.select(*KEY, fx.normalize_list(F.col("Type_of_Loan")).alias("Type_of_Loan"))


def income_ratios(spark: SparkSession, root: str) -> DataFrame:
    df = _financials(spark, root)
    enc = feat.financial_encodings(df)
    return df.select(*KEY, *[enc[c].alias(c) for c in ("debt_to_income_ratio", "emi_to_income_ratio")])


def age_group(spark: SparkSession, root: str) -> DataFrame:
    df = inputs.cleaned_rows(spark, root, presets.ATTRIBUTES)
    return df.select(*KEY, "Age", fx.age_group(F.col("Age")).alias("age_group"))


FINANCIAL_FEATURE_COLUMNS = (
    "Customer_ID", "snapshot_date", "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts",
    "Num_Credit_Card", "Interest_Rate", "Num_of_Loan", "Type_of_Loan", "Delay_from_due_date",
    "Num_of_Delayed_Payment", "Changed_Credit_Limit", "Num_Credit_Inquiries", "Outstanding_Debt",
    "Credit_Utilization_Ratio", "Total_EMI_per_month", "Amount_invested_monthly", "Monthly_Balance",
    "credit_history_months", "credit_mix_encoded", "payment_of_min_amount_encoded", "pb_spend_level",
    "pb_payment_value_level", "debt_to_income_ratio", "emi_to_income_ratio",
)


def financial_features(spark: SparkSession, root: str) -> DataFrame:
    """Financial part of the feature store for every cleaned financial row."""
    return feat.financial_features(_financials(spark, root)).select(*FINANCIAL_FEATURE_COLUMNS)


def attribute_features(spark: SparkSession, root: str) -> DataFrame:
    """Attribute part of the feature store, without name and identity number."""
    df = feat.attribute_features(inputs.cleaned_rows(spark, root, presets.ATTRIBUTES))
    return df.select(*KEY, "Age", "Occupation", "age_group")


def clickstream_features(spark: SparkSession, root: str) -> DataFrame:
    """Per silver clickstream row and feature: value and point-in-time history statistics."""
    clicks = inputs.silver_rows(spark, root, presets.CLICKSTREAM)
    return feat.history_long(feat.history_stats(feat.dealt_by_customer(clicks)))


def clickstream_row_totals(spark: SparkSession, root: str) -> DataFrame:
    """Row sum and row mean of the twenty counters for every feed row (NULL as 0)."""
    df = inputs.raw_feed(spark, root, presets.CLICKSTREAM)
    as_float = df.select(*KEY, *[F.col(c).cast("float").alias(c) for c in presets.CLICK_COLS])
    totals = fx.row_totals()
    return as_float.select(*KEY, totals["fe_sum"].alias("fe_sum"), totals["fe_mean"].alias("fe_mean"))


def feature_store_plan(spark: SparkSession, root: str, contracts=None) -> DataFrame:
    """The feature store of the backfill months as one lazy plan over the feeds."""
    contracts = contracts or layers.contracts_from(spark, root)
    fin = inputs.silver_rows(spark, root, presets.FINANCIALS, contracts)
    attr = inputs.silver_rows(spark, root, presets.ATTRIBUTES, contracts)
    clicks = inputs.silver_rows(spark, root, presets.CLICKSTREAM, contracts)
    return feat.feature_store(fin, attr, feat.dealt_by_customer(clicks), layers.gold_contract(contracts, presets.FEATURE_STORE))


def feature_store(spark: SparkSession, root: str) -> DataFrame:
    """Build the 90-column feature store of the backfill months, write it and read it back."""
    contracts = layers.contracts_from(spark, root)
    contract = layers.gold_contract(contracts, presets.FEATURE_STORE)
    path = layers.MartPaths(storage.new_run_folder(spark, "feature-store")).gold(presets.FEATURE_STORE)
    fin = inputs.silver_rows(spark, root, presets.FINANCIALS, contracts)
    attr = inputs.silver_rows(spark, root, presets.ATTRIBUTES, contracts)
    clicks = inputs.silver_rows(spark, root, presets.CLICKSTREAM, contracts)
    layers.feature_store_job(fin, attr, clicks, contract, path, presets.BACKFILL_START, presets.BACKFILL_END)
    return layers.read_silver(spark, path, contract)


def feature_store_rows(spark: SparkSession, root: str) -> DataFrame:
    """The feature store of the backfill months, one row per customer, month and feature."""
    return feat.features_long(feature_store(spark, root))


def feature_store_all_dates(spark: SparkSession, root: str) -> DataFrame:
    """Build the feature store for financial rows of every date, replacing it whole; one row per feature."""
    contracts = layers.contracts_from(spark, root)
    contract = layers.gold_contract(contracts, presets.FEATURE_STORE)
    path = layers.MartPaths(storage.new_run_folder(spark, "feature-store-all")).gold(presets.FEATURE_STORE)
    fin, attr, clicks = (
        inputs.silver_rows(spark, root, table, contracts, start=None, end=None)
        for table in (presets.FINANCIALS, presets.ATTRIBUTES, presets.CLICKSTREAM)
    )
    layers.feature_store_job(fin, attr, clicks, contract, path)
    return feat.features_long(layers.read_silver(spark, path, contract))


def customer_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension: each version of name, age, identity number and occupation, and when it held."""
    return feat.version_history(inputs.silver_rows(spark, root, presets.ATTRIBUTES), ["Name", "Age", "SSN", "Occupation"])


def score_ready(loans: DataFrame, store: DataFrame) -> DataFrame:
    """One row per loan with all features of its customer's newest store row, NULL where there is none.

    Loans of one customer are spread over several tasks.
    """
    newest = dedup.latest_version(store, [CUST], SNAP).withColumnRenamed(SNAP, "feature_date")
    return join_one_per_key(loans, newest, CUST, how="left", wide=True)


def live_loan_features(spark: SparkSession, root: str, as_of: dt.date = presets.BACKFILL_END) -> DataFrame:
    """State of every loan at ``as_of`` and its customer's newest features, from a written scoring table."""
    ledger = inputs.latest_ledger(spark, root, start=as_of, end=as_of)
    loans = with_delinquency(ledger).select("loan_id", CUST, "mob", "dpd")
    path = f"{storage.new_run_folder(spark, 'scoring')}/gold/live_loan_features"
    score_ready(loans, feature_store(spark, root).where(F.col(SNAP) <= F.lit(as_of))).write.parquet(path)
    keys = ["loan_id", CUST, "mob", "dpd", "feature_date"]
    table = feat.features_long(spark.read.parquet(path), keys)
    return table.select("loan_id", "feature", CUST, "mob", "dpd", "feature_date", "number_value", "text_value")


def ssn_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Customers linked by shared identity numbers, directly or through chains.

    Each identity number links its customers to the smallest of them (a
    star, never all pairs); connected components then merge chains. An
    identity number shared by very many customers is split over several
    tasks by a salted join.
    """
    rows = inputs.cleaned_rows(spark, root, presets.ATTRIBUTES)
    pairs = rows.where(F.col("SSN").isNotNull() & F.col(CUST).isNotNull()).select("SSN", CUST).distinct()
    pairs = storage.checkpointed(pairs)
    hub = pairs.groupBy("SSN").agg(F.min(CUST).alias("hub"))
    linked = join_one_per_key(pairs, hub, "SSN")
    edges = linked.where(F.col(CUST) != F.col("hub")).select(F.col(CUST).alias("u"), F.col("hub").alias("v"))
    labels = connected_components(edges)
    members = pairs.join(labels.withColumnRenamed("node", CUST), CUST)
    clusters = members.groupBy("component").agg(
        F.count_distinct(CUST).cast("bigint").alias("cluster_size"),
        F.count_distinct("SSN").cast("bigint").alias("ssn_count"),
    )
    per_customer = labels.select(F.col("node").alias(CUST), "component")
    # A large cluster is one hot component id: its members are split as well.
    out = join_one_per_key(per_customer, clusters.where(F.col("cluster_size") >= 2), "component")
    return out.select(CUST, F.col("component").alias("cluster_id"), "cluster_size", "ssn_count")
