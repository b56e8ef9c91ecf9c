"""Jobs that keep a built mart up to date: new months, changed deliveries, late months, erased customers."""

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lendmart import presets
from lendmart.operators import digests, history
from lendmart.operators.features import dealt_by_customer, history_stats
from lendmart.plans import backfill, erasure, histories, inputs, layers, monthly
from lendmart.sources import storage
from tests.conftest import data_dir, rows_equal

START, NOV, DEC = dt.date(2024, 6, 1), dt.date(2024, 11, 1), dt.date(2024, 12, 1)
CUST = presets.CUSTOMER_COL


def dated(how, month):
    return f"snapshot_date {how} DATE'{month}'"


@pytest.fixture(scope="module")
def source(spark):
    """Feeds in which, made up for the tests, some ledger rows lack their customer and some name another one."""
    root = data_dir("sf0.001")
    feeds, lot = backfill.source_feeds(spark, root), F.crc32("loan_id") % 3
    missing, moved = F.expr(dated("=", "2024-09-01")) & (lot == 0), F.expr(dated("=", "2024-08-01")) & (lot == 1)
    customer = F.when(missing, F.lit(None)).when(moved, "CUS_0x1").otherwise(F.col(CUST))
    return {**feeds, presets.LOANS: feeds[presets.LOANS].withColumn(CUST, customer)}, layers.contracts_from(spark, root)


@pytest.fixture(scope="module")
def built(spark, source, tmp_path_factory):
    """A mart of half a year; tests that change it take a copy."""
    out = str(tmp_path_factory.mktemp("mart") / "built")
    backfill.run_backfill(spark, *source, out, START, DEC)
    return out


@pytest.fixture
def mart(built, tmp_path):
    return shutil.copytree(built, tmp_path / "mart").as_posix()


def _tables(spark, root, contracts):
    paths = layers.MartPaths(root)
    return {step.name: backfill.read_step_table(spark, paths, step, contracts) for step in backfill.backfill_steps()}


def _same(spark, root, other, contracts):
    left, right = (_tables(spark, r, contracts) for r in (root, other))
    for name, table in left.items():
        rows_equal(table.collect(), right[name].select(*table.columns).collect())


def _stamps(root, month=None):
    return {f: f.stat().st_mtime_ns for f in Path(root).glob("*/*/snapshot_date=*/*.parquet") if month is None or str(month) in f.as_posix()}


def test_month_added_alone_equals_the_whole_backfill(spark, source, built, tmp_path):
    feeds, contracts = source
    out = str(tmp_path / "mart")
    backfill.run_backfill(spark, {t: f.where(dated("<", DEC)) for t, f in feeds.items()}, contracts, out, START, NOV)
    new = {t: f.where(dated("=", DEC)) for t, f in feeds.items()}
    shutil.copytree(out, tmp_path / "bare")
    before = _stamps(out)
    for _ in range(2):
        monthly.add_month(spark, new, contracts, out, DEC)
        _same(spark, out, built, contracts)
    assert before.items() <= _stamps(out).items()
    # Earlier rows aren't needed: without any, the new month's features are the same.
    for table in presets.FEEDS:
        for layer in ("bronze", "silver"):
            for folder in (tmp_path / "bare" / layer / table).glob("snapshot_date=*"):
                shutil.rmtree(folder)
    monthly.add_month(spark, new, contracts, str(tmp_path / "bare"), DEC)
    stores = [_tables(spark, r, contracts)["gold.feature_store"].where(dated("=", DEC)) for r in (str(tmp_path / "bare"), built)]
    assert stores[0].count() > 0
    rows_equal(stores[0].collect(), stores[1].collect())


def test_only_changed_months_are_rebuilt(spark, source, mart, tmp_path):
    feeds, contracts = source
    july, october = dt.date(2024, 7, 1), dt.date(2024, 10, 1)
    again = {t: f.repartition(3) for t, f in feeds.items()}
    before = _stamps(mart)
    assert monthly.update_changed_months(spark, again, contracts, mart, START, DEC).isEmpty() and _stamps(mart) == before
    raised = F.when(F.expr(dated("=", july)), F.col("overdue_amt") + 100).otherwise(F.col("overdue_amt"))
    again[presets.LOANS] = again[presets.LOANS].withColumn("overdue_amt", raised)
    again[presets.CLICKSTREAM] = again[presets.CLICKSTREAM].where(dated("!=", october))
    report = {tuple(r[:3]): r[3] for r in monthly.update_changed_months(spark, again, contracts, mart, START, DEC).collect()}
    want = {(layer, presets.LOANS, july) for layer in ("bronze", "silver")} | {("gold", presets.LABEL_STORE, july)}
    want |= {(layer, presets.CLICKSTREAM, october) for layer in ("bronze", "silver")} | {("gold", presets.FEATURE_STORE, m) for m in (october, NOV, DEC)}
    assert set(report) == want and report["bronze", presets.CLICKSTREAM, october] == report["silver", presets.CLICKSTREAM, october] == 0
    fresh = str(tmp_path / "fresh")
    backfill.run_backfill(spark, again, contracts, fresh, START, DEC)
    _same(spark, mart, fresh, contracts)
    assert monthly.update_changed_months(spark, again, contracts, mart, START, DEC).isEmpty()


def test_stopped_refresh_is_finished_by_the_backfill(spark, source, built, tmp_path, monkeypatch):
    feeds, contracts = source
    month, out = dt.date(2024, 9, 1), str(tmp_path / "mart")
    clicks = feeds[presets.CLICKSTREAM]
    lacking = {**feeds, presets.CLICKSTREAM: clicks.where(dated("!=", month))}
    backfill.run_backfill(spark, lacking, contracts, out, START, DEC)
    run_step = backfill.run_step

    def stopping(spark, step, *args):
        if step.layer == "gold":
            raise InterruptedError
        run_step(spark, step, *args)

    monkeypatch.setattr(backfill, "run_step", stopping)
    with pytest.raises(InterruptedError):
        backfill.refresh_late_clickstream(spark, clicks.where(dated("=", month)), contracts, out, month, DEC)
    monkeypatch.undo()
    backfill.run_backfill(spark, lacking, contracts, out, START, DEC)
    _same(spark, out, built, contracts)


def test_erased_customers_leave_no_rows(spark, source, mart):
    contracts = source[1]
    before = {name: [tuple(r) for r in t.collect()] for name, t in _tables(spark, mart, contracts).items()}
    columns = {name: t.columns for name, t in _tables(spark, mart, contracts).items()}
    ledger = [dict(zip(columns["bronze.lms_loan_daily"], r)) for r in before["bronze.lms_loan_daily"]]
    holders = {}
    for r in ledger:
        holders.setdefault(r["loan_id"], set()).add(r[CUST])
    unnamed = [r["loan_id"] for r in ledger if r[CUST] is None]
    assert unnamed, "the test needs loans with a missing customer"
    asked = {sorted(c for c in holders[loan] if c)[0] for loan in unnamed if holders[loan] - {None}} | {"CUS_0x1", "nobody"}

    def owners(name, row):
        row = dict(zip(columns[name], row))
        return {row[CUST]} if row[CUST] is not None else holders.get(row.get("loan_id"), set()) - {None}

    counts = {}
    for table, column in erasure.COUNTS.items():
        for row in before[f"bronze.{table}"]:
            for customer in owners(f"bronze.{table}", row) & asked:
                counts.setdefault(customer, dict.fromkeys(erasure.COUNTS.values(), 0))[column] += 1
    requests = spark.createDataFrame([(c,) for c in [*asked, None, "CUS_0x1"]], f"{CUST} string")
    got = {r[CUST]: {c: r[c] for c in erasure.COUNTS.values()} for r in erasure.erase_customers(spark, requests, mart).collect()}
    assert got == counts and "CUS_0x1" in got
    for name, table in _tables(spark, mart, contracts).items():
        rows_equal(table.collect(), [r for r in before[name] if not owners(name, r) & asked])
    stored = histories.read_history(spark, layers.MartPaths(mart), DEC)
    assert stored.count() > 0 and stored.where(F.col(CUST).isin(list(asked))).isEmpty()
    stamps = _stamps(mart)
    assert erasure.erase_customers(spark, requests, mart).isEmpty() and _stamps(mart) == stamps


def test_rewrite_survives_a_stop(spark, tmp_path, monkeypatch):
    path, months = str(tmp_path / "t"), [START, DEC]
    rows = spark.createDataFrame([(i, months[i % 2]) for i in range(10)], "v int, snapshot_date date")
    storage.replace_months(rows, path, months)
    replace = storage.replace_months

    def stopping(df, path, *args):
        replace(df.limit(0), path, *args)  # the old rows are gone already
        raise InterruptedError

    monkeypatch.setattr(storage, "replace_months", stopping)
    with pytest.raises(InterruptedError):
        storage.rewrite_months(spark.read.parquet(path).where("v > 4"), path, months)
    monkeypatch.undo()
    storage.finish_rewrite(spark, path)
    assert sorted(r["v"] for r in spark.read.parquet(path).collect()) == [5, 6, 7, 8, 9]


def test_rewrite_moves_files_and_survives_a_stop_between_them(spark, tmp_path, monkeypatch):
    path, months = tmp_path / "t", [START, NOV, DEC]
    rows = spark.createDataFrame([(i, months[i // 20]) for i in range(60)], "v int, snapshot_date date").repartition(4, "v")
    storage.replace_months(rows, str(path), months)
    move, copied = storage.move_files, set()

    def stopping(spark, source, *args):
        copied.update(f"{f.parent.name}/{f.name}" for f in Path(source).parent.glob("*/*.parquet"))
        move(spark, source, *args)
        raise InterruptedError

    monkeypatch.setattr(storage, "move_files", stopping)
    with pytest.raises(InterruptedError):
        storage.rewrite_months(rows.where(f"v % 10 != 1 AND {dated('!=', NOV)}"), str(path), months)
    monkeypatch.undo()
    storage.finish_rewrite(spark, str(path))
    left = spark.read.parquet(str(path)).select("v", F.substring_index("_metadata.file_path", "/", -2).alias("file")).collect()
    assert sorted(r["v"] for r in left) == [v for v in range(60) if v % 10 != 1 and v // 20 != 1]
    # Of each month's files one is written again, the others are moved.
    assert len(copied) == 8 and len(copied - {r["file"] for r in left}) == 2


def test_history_shuffles_rows_as_they_are(spark):
    clicks = spark.read.schema(presets.RAW_SCHEMAS[presets.CLICKSTREAM]).parquet(f"{data_dir('sf0.001')}/{presets.CLICKSTREAM}.parquet")
    for made in (history.summarize(clicks), history_stats(dealt_by_customer(clicks))):
        plan = made._jdf.queryExecution().executedPlan().toString()
        shuffled = plan[plan.index("Exchange") :]
        assert plan.count("Exchange") == 1 and "partial_avg" not in shuffled and "as double" not in shuffled


def test_merged_history_equals_the_window(spark):
    clicks = inputs.silver_rows(spark, data_dir("sf0.001"), presets.CLICKSTREAM)
    parts = [clicks.where(dated("<", "2023-09-01")), clicks.where("snapshot_date >= '2023-09-01' AND snapshot_date < '2024-12-01'"), clicks.where(dated("=", DEC))]
    summary = history.summarize(parts[0])
    for part in parts[1:]:
        summary = history.merge(summary, history.summarize(part))
    want = history_stats(clicks).where(dated("=", DEC))
    rows_equal(history.with_history(parts[2], summary).select(*want.columns).collect(), want.collect())


def test_digests_tell_rows_apart_but_not_their_order(spark):
    schema = "a string, b string, snapshot_date date"
    rows = [("x", None, DEC), (None, "x", NOV), ("x", "y", DEC), ("x", "y", DEC)]
    digest = lambda rows: digests.month_digests(spark.createDataFrame(rows, schema), [NOV, DEC])
    first = digest(rows)
    assert first == digest(rows[::-1]) and first[DEC][0] == 3 and START not in first
    assert first != digest(rows[:-1]) and digest([("x", None, DEC)]) != digest([(None, "x", DEC)])
    wider = spark.createDataFrame(rows, schema).select("snapshot_date", F.lit(None).cast("string").alias("new"), "b", "a")
    assert digests.month_digests(wider, [NOV, DEC]) == first
    watched, seen = digests.observe_digests(spark.createDataFrame(rows, schema), [START, NOV, DEC])
    watched.collect()
    assert digests.observed_digests(seen.get, [START, NOV, DEC]) == first
