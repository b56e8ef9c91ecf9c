"""Month replacement, appends, schema merge, de-duplication properties and ledger merges."""

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from lendmart import presets
from lendmart.operators import dedup
from lendmart.plans import layers, ledger
from lendmart.sources import storage
from tests.conftest import data_dir, rows_equal

SCHEMA = "k string, v int, snapshot_date date"
JAN, FEB, MAR = dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2023, 3, 1)


def _folder():
    return tempfile.mkdtemp(prefix="lendmart-test-") + "/t"


def _read(spark, path):
    return sorted(tuple(r) for r in spark.read.schema(SCHEMA).parquet(path).select("k", "v", "snapshot_date").collect())


def test_replace_months_is_idempotent_and_local(spark):
    path = _folder()
    rows = spark.createDataFrame([("a", 1, JAN), ("b", 2, FEB), ("c", 3, MAR)], SCHEMA)
    counts = storage.replace_months(rows, path, [JAN, FEB, MAR])
    assert counts == {JAN: 1, FEB: 1, MAR: 1}
    before = _read(spark, path)
    storage.replace_months(rows.where(F.col("snapshot_date") == FEB), path, [FEB])
    assert _read(spark, path) == before
    storage.replace_months(spark.createDataFrame([("z", 9, FEB)], SCHEMA), path, [FEB])
    assert _read(spark, path) == [("a", 1, JAN), ("c", 3, MAR), ("z", 9, FEB)]


def test_emptied_month_is_cleared(spark):
    path = _folder()
    rows = spark.createDataFrame([("a", 1, JAN), ("b", 2, FEB)], SCHEMA)
    storage.replace_months(rows, path, [JAN, FEB])
    counts = storage.replace_months(rows.where(F.col("snapshot_date") == JAN), path, [JAN, FEB])
    assert counts == {JAN: 1, FEB: 0}
    assert _read(spark, path) == [("a", 1, JAN)]


def test_rows_of_many_months_are_counted_by_few_aggregates(spark):
    months = [dt.date(2015 + n // 12, n % 12 + 1, 1) for n in range(130)]
    assert len(storage.months_seen("snapshot_date", months[:24])) == 1
    filled = {m: n % 3 + 1 for n, m in enumerate(months) if n in (0, 1, 58, 59, 60, 61, 119, 120, 129)}
    rows = spark.createDataFrame([("a", v, m) for m, n in filled.items() for v in range(n)], SCHEMA)
    path = _folder()
    assert storage.replace_months(rows, path, months) == dict.fromkeys(months, 0) | filled
    assert storage.write_batch(rows, _folder(), 0, months) == list(filled)
    # Months that a later write leaves without rows count as empty, not as stored before.
    assert storage.replace_months(rows.where(F.col("snapshot_date") == months[60]), path, months) == dict.fromkeys(months, 0) | {months[60]: filled[months[60]]}


def test_append_doubles_rows(spark):
    path = _folder()
    rows = spark.createDataFrame([("a", 1, JAN), ("b", 2, dt.date(2023, 1, 15))], SCHEMA)
    storage.append_rows(rows, path)
    storage.append_rows(rows, path)
    assert len(_read(spark, path)) == 4


def test_schema_merge_reads_null_for_new_column(spark):
    path = _folder()
    feed = spark.read.schema(presets.RAW_SCHEMAS[presets.LOANS]).parquet(f"{data_dir('sf0.001')}/lms_loan_daily.parquet")
    cut = F.lit(dt.date(2023, 7, 1))
    layers.bronze_ingest(feed.where(F.col("snapshot_date") < cut).drop("extract_ts"), path, "2023-01-01", "2023-06-01")
    layers.bronze_ingest(feed.where(F.col("snapshot_date") >= cut), path, "2023-07-01", "2024-12-01")
    back = layers.read_bronze(spark, path, presets.LOANS)
    assert back.columns == [c.strip().split(" ")[0] for c in presets.RAW_SCHEMAS[presets.LOANS].split(",")]
    assert back.where((F.col("snapshot_date") < cut) & F.col("extract_ts").isNotNull()).count() == 0
    expected = feed.where(F.col("snapshot_date").between("2023-01-01", "2024-12-01") & (F.dayofmonth("snapshot_date") == 1))
    assert back.count() == expected.count()


def test_dedup_ignores_input_order(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), rng.choice([JAN, FEB]), rng.randint(0, 3), rng.choice([None, "x", "y"])) for _ in range(60)]
    schema = "k string, snapshot_date date, v int, w string"
    results = []
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, schema).repartition(4)
        results.append(sorted(map(tuple, dedup.dedup_by_key(df, ["k", "snapshot_date"]).collect()), key=str))
    assert results[0] == results[1] == results[2]
    keys = {(k, d) for k, d, _, _ in rows}
    assert len(results[0]) == len(keys)
    assert all(tuple(r) in set(rows) for r in results[0])


def test_latest_version_prefers_latest_export(spark):
    schema = "loan_id string, snapshot_date date, extract_ts timestamp, overdue_amt double"
    t1, t2 = dt.datetime(2023, 2, 1), dt.datetime(2023, 5, 1)
    df = spark.createDataFrame([("L", JAN, None, 1.0), ("L", JAN, t2, 3.0), ("L", JAN, t1, 2.0), ("M", JAN, None, 4.0)], schema)
    got = {r["loan_id"]: r["overdue_amt"] for r in dedup.latest_version(df, ["loan_id", "snapshot_date"], "extract_ts").collect()}
    assert got == {"L": 3.0, "M": 4.0}


def test_ledger_merge_is_order_independent_and_idempotent(spark):
    contracts = layers.contracts_from(spark, data_dir())
    contract = layers.silver_contract(contracts, presets.LOANS)
    from lendmart.plans import inputs

    rows = inputs.typed_ledger_rows(spark, data_dir("sf0.001"))
    ordered = rows.withColumn("_b", F.when(F.col("extract_ts").isNull(), 0).otherwise(F.dayofmonth("extract_ts") % 3))
    batches = [ordered.where(F.col("_b") == b).drop("_b") for b in range(3)]
    want = inputs.latest_ledger(spark, data_dir("sf0.001")).collect()
    for order in ([0, 1, 2], [2, 1, 0]):
        path = _folder()
        for b in order:
            ledger.merge_ledger(batches[b], path, contract, batch=order.index(b))
        for again in (0, 3):
            ledger.merge_ledger(batches[order[0]], path, contract, batch=again)
        got = layers.read_merged(spark, path, presets.LOANS, contract, ledger.BACKFILL_MONTHS).collect()
        rows_equal(got, want)


def test_csv_feed_reads_like_parquet(spark):
    from lendmart.sources import feeds

    root = tempfile.mkdtemp(prefix="lendmart-csv-")
    parquet = feeds.read_feed(spark, data_dir("sf0.001"), presets.LOANS)
    parquet.write.option("header", True).csv(f"{root}/{presets.LOANS}.csv")
    declared = feeds.read_feed(spark, root, presets.LOANS, fmt="csv")
    assert declared.schema == parquet.schema
    rows_equal(declared.collect(), parquet.collect())
    inferred = feeds.read_csv(spark, f"{root}/{presets.LOANS}.csv")
    assert inferred.columns == parquet.columns and inferred.count() == parquet.count()
