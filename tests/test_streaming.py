"""Streaming jobs on small made-up ledgers: restarts, late corrections and replays."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from lendmart import presets
from lendmart.operators import dedup
from lendmart.operators.features import history_stats
from lendmart.plans import inputs, layers
from lendmart.plans import ledger as ledger_jobs
from lendmart.streaming import streams
from tests.conftest import data_dir, rows_equal

JAN, FEB, MAR = dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2023, 3, 1)
T1, T2, T3 = dt.datetime(2023, 7, 5), dt.datetime(2023, 8, 5), dt.datetime(2023, 9, 5)


def _row(loan, snap, ts, overdue, inst=6, customer="C1"):
    # Made-up loan rows for the test.
    return (loan, snap, customer, JAN, 10, inst, 1000.0, 100.0, 100.0 - overdue, overdue, 900.0, ts)


FIRST_WAVE = [
    _row("L1", JAN, None, 0.0),
    _row("L1", JAN, None, 0.0),  # re-sent copy
    _row("L1", FEB, T2, 100.0),
    _row("L2", FEB, T1, 0.0, customer=None),
    _row("L3", dt.date(2023, 2, 15), T1, 0.0),  # mid-month row, never ingested
]
SECOND_WAVE = [
    _row("L1", FEB, T3, 300.0),  # late correction
    _row("L2", FEB, None, 50.0, customer=None),  # older version arriving later
    _row("L1", MAR, T3, 0.0),
    _row("L1", JAN, None, 0.0),  # replayed copy
]


def _folders():
    root = tempfile.mkdtemp(prefix="lendmart-stream-")
    return f"{root}/landing", f"{root}/checkpoint", f"{root}/ledger", f"{root}/totals", f"{root}/labels"


def _land(spark, rows, landing):
    spark.createDataFrame(rows, presets.RAW_SCHEMAS[presets.LOANS]).coalesce(1).write.mode("append").parquet(landing)


def _expected_latest(spark, contract, rows):
    df = spark.createDataFrame(rows, presets.RAW_SCHEMAS[presets.LOANS]).where(F.dayofmonth("snapshot_date") == 1)
    typed = layers.clean_feed(df, presets.LOANS, contract)
    return dedup.latest_version(typed, ["loan_id", "snapshot_date"], "extract_ts").collect()


def test_ledger_upsert_stream_survives_restart_and_late_rows(spark):
    contracts = layers.contracts_from(spark, data_dir())
    contract = layers.silver_contract(contracts, presets.LOANS)
    landing, checkpoint, ledger, totals, _ = _folders()
    restated = []

    def restate(months, _):
        restated.append(months)
        streams.restate_portfolio(spark, ledger, contract, totals, months)

    for wave in (FIRST_WAVE, SECOND_WAVE):
        _land(spark, wave, landing)
        streams.stream_silver(spark, landing, presets.LOANS, contract, ledger, checkpoint, restate)
    got = layers.read_merged(spark, ledger, presets.LOANS, contract, [JAN, FEB, MAR]).collect()
    want = _expected_latest(spark, contract, FIRST_WAVE + SECOND_WAVE)
    rows_equal(got, want)
    by_key = {(r["loan_id"], r["snapshot_date"]): r["overdue_amt"] for r in got}
    assert by_key[("L1", FEB)] == 300.0 and by_key[("L2", FEB)] == 0.0
    assert ("L3", dt.date(2023, 2, 15)) not in by_key
    monthly = {r["snapshot_date"]: r for r in spark.read.parquet(totals).collect()}
    assert monthly[FEB]["loans"] == 2 and monthly[FEB]["customers"] == 1 and monthly[FEB]["delinquent_loans"] == 1
    assert len(restated) == 2


def test_label_stream_emits_each_key_once(spark):
    contracts = layers.contracts_from(spark, data_dir())
    landing, checkpoint, silver, _, labels = _folders()
    for wave in (FIRST_WAVE, SECOND_WAVE):
        _land(spark, wave, landing)
        streams.stream_label_store(spark, landing, contracts, silver, labels, checkpoint)
    gold = layers.gold_contract(contracts, presets.LABEL_STORE)
    got = layers.read_silver(spark, labels, gold).collect()
    keys = [(r["loan_id"], r["snapshot_date"]) for r in got]
    assert sorted(keys) == sorted({("L1", JAN), ("L1", FEB), ("L1", MAR), ("L2", FEB)})
    assert all(r["label_def"] == "30dpd_6mob" for r in got)


def test_bronze_stream_is_exactly_once_across_restarts(spark):
    landing, checkpoint, out, _, _ = _folders()
    for wave in (FIRST_WAVE, SECOND_WAVE):
        _land(spark, wave, landing)
        streams.stream_bronze(spark, landing, presets.LOANS, out, checkpoint)
    # Running again with nothing new changes nothing.
    streams.stream_bronze(spark, landing, presets.LOANS, out, checkpoint)
    got = layers.read_bronze(spark, out, presets.LOANS).collect()
    want = [r for r in FIRST_WAVE + SECOND_WAVE if r[1].day == 1]
    rows_equal(got, want)


def test_labels_follow_the_copy_that_entered_the_streamed_ledger_first(spark):
    contracts = layers.contracts_from(spark, data_dir())
    landing, checkpoint, silver, _, labels = _folders()
    arrivals = [
        [_row("L1", JAN, None, 0.0, inst=6), _row("L2", JAN, None, 0.0, inst=None)],
        [_row("L1", JAN, T1, 0.0, inst=7), _row("L2", JAN, T1, 0.0, inst=6), _row(None, JAN, T1, 0.0)],
        [_row(None, JAN, T2, 500.0)],
    ]
    for wave in arrivals:
        _land(spark, wave, landing)
        streams.stream_label_store(spark, landing, contracts, silver, labels, checkpoint)
    ledger = layers.read_batches(spark, silver, presets.LOANS, layers.silver_contract(contracts, presets.LOANS), [JAN])
    assert {(r["loan_id"], r["installment_num"]) for r in ledger.collect()} == {("L1", 6), ("L2", None), (None, 6)}
    got = layers.read_silver(spark, labels, layers.gold_contract(contracts, presets.LABEL_STORE)).collect()
    assert sorted((r["loan_id"] or "", r["label"]) for r in got) == [("", 0), ("L1", 0)]


def test_replaying_a_lost_batch_restores_the_ledger_and_touches_no_other_batch(spark, tmp_path):
    contract = layers.silver_contract(layers.contracts_from(spark, data_dir()), presets.LOANS)
    waves = [spark.createDataFrame(w, presets.RAW_SCHEMAS[presets.LOANS]).where(F.dayofmonth("snapshot_date") == 1) for w in (FIRST_WAVE, SECOND_WAVE)]
    typed = [layers.clean_feed(w.withColumn("channel", F.lit("branch")), presets.LOANS, contract) for w in waves]
    path = str(tmp_path / "ledger")
    # The first batch's output is absent, as after a stop between removing and renaming its files.
    ledger_jobs.merge_ledger(typed[1], path, contract, batch=1)
    before = {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    ledger_jobs.merge_ledger(typed[0], path, contract, batch=0)
    assert before and all(f.stat().st_mtime_ns == t for f, t in before.items())
    got = layers.read_merged(spark, path, presets.LOANS, contract, [JAN, FEB, MAR])
    assert {r["channel"] for r in got.collect()} == {"branch"}
    rows_equal(got.drop("channel").collect(), _expected_latest(spark, contract, FIRST_WAVE + SECOND_WAVE))


def test_late_clicks_restate_only_their_customer(spark):
    contract = layers.silver_contract(layers.contracts_from(spark, data_dir()), presets.CLICKSTREAM)
    landing, checkpoint, silver, history, _ = _folders()
    rest = [None] * 19
    waves = [
        [("C1", 10, *rest, JAN), ("C1", 30, *rest, MAR), ("C2", 5, *rest, MAR), (None, 1, *rest, MAR)],
        [("C1", 20, *rest, FEB), (None, 2, *rest, FEB)],
    ]
    columns = ["Customer_ID", *presets.CLICK_COLS, "snapshot_date"]
    for wave in waves:
        schema = ", ".join(f"{c} {'string' if c == 'Customer_ID' else 'date' if c == 'snapshot_date' else 'int'}" for c in columns)
        spark.createDataFrame(wave, schema).coalesce(1).write.mode("append").parquet(landing)
        streams.stream_clickstream_history(spark, landing, contract, silver, history, checkpoint)
    first = streams.read_history(spark, history).where("feature = 'fe_1'").collect()
    means = {(r["Customer_ID"], r["snapshot_date"]): r["history_mean"] for r in first}
    assert means == {("C1", JAN): 10, ("C1", FEB): 15, ("C1", MAR): 20, ("C2", MAR): 5, (None, FEB): None, (None, MAR): None}
    restated = spark.read.parquet(history).where("batch = 1").select("Customer_ID", "snapshot_date").collect()
    assert {tuple(r) for r in restated} == {("C1", FEB), ("C1", MAR), (None, FEB), (None, MAR)}


def test_deduplicating_stream_drops_repeats_and_late_rows(spark):
    landing, checkpoint, out, _, _ = _folders()
    may = dt.date(2023, 5, 1)
    waves = [
        [_row("L1", JAN, None, 0.0), _row("L1", MAR, None, 0.0)],
        [_row("L1", MAR, None, 0.0), _row("L1", MAR, T1, 5.0), _row("L2", may, T1, 0.0)],  # a repeat and a correction
        [_row("L3", MAR, T1, 0.0), _row("L2", may, T1, 0.0), _row("L3", may, T1, 0.0)],  # March is late by now
    ]
    for wave in waves:
        _land(spark, wave, landing)
        streams.stream_dedup_watermark(spark, landing, out, checkpoint)
    got = sorted((r["loan_id"], r["snapshot_date"], r["overdue_amt"]) for r in layers.read_bronze(spark, out, presets.LOANS).collect())
    assert got == [("L1", JAN, 0.0), ("L1", MAR, 0.0), ("L1", MAR, 5.0), ("L2", may, 0.0), ("L3", may, 0.0)]


def test_deduplicating_stream_judges_each_batch_by_all_earlier_ones(spark):
    landing, checkpoint, out, _, _ = _folders()
    may = dt.date(2023, 5, 1)
    for wave in ([_row("L1", JAN, None, 0.0)], [_row("L1", may, None, 0.0)], [_row("L2", JAN, None, 0.0), _row("L1", may, None, 0.0)]):
        _land(spark, wave, landing)
    # One run with a batch per delivery; before the third, May has been seen.
    streams.stream_dedup_watermark(spark, landing, out, checkpoint, max_files_per_trigger=1)
    stored = spark.read.parquet(out)
    assert sorted((r["loan_id"], r["snapshot_date"]) for r in stored.collect()) == [("L1", JAN), ("L1", may)]


def test_a_run_of_many_batches_restates_the_history_once(spark):
    contract = layers.silver_contract(layers.contracts_from(spark, data_dir()), presets.CLICKSTREAM)
    landing, checkpoint, silver, history, _ = _folders()
    for month, value in ((JAN, 10), (MAR, 30), (FEB, 20)):
        wave = [("C1", value, *[None] * 19, month)]
        spark.createDataFrame(wave, presets.RAW_SCHEMAS[presets.CLICKSTREAM]).coalesce(1).write.mode("append").parquet(landing)
    for _ in range(2):
        streams.stream_clickstream_history(spark, landing, contract, silver, history, checkpoint, max_files_per_trigger=1)
    means = {r["snapshot_date"]: r["history_mean"] for r in streams.read_history(spark, history).where("feature = 'fe_1'").collect()}
    assert means == {JAN: 10, FEB: 15, MAR: 20}
    assert spark.read.parquet(history).count() == 3 and spark.read.parquet(silver).select("batch").distinct().count() == 3


def test_restated_rows_are_shuffled_once(spark):
    contracts = layers.contracts_from(spark, data_dir("sf0.001"))
    silver = inputs.cleaned_rows(spark, data_dir("sf0.001"), presets.CLICKSTREAM, contracts).withColumn("batch", F.lit(0))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        changed = streams.changed_customers({presets.CLICKSTREAM: silver}, {presets.CLICKSTREAM: -1})
        rows = streams.rows_of_customers(silver, changed, layers.silver_contract(contracts, presets.CLICKSTREAM))
        plan = history_stats(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # One for the rows, one for the customers.
    assert plan.count("Exchange hashpartitioning") == 2
