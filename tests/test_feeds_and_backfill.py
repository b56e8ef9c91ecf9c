"""Feeds whose columns move and grow, extreme arrears, and which steps a backfill repeats."""

import datetime as dt

from pyspark.sql import functions as F

from lendmart import presets
from lendmart.functions import delinquency as dq
from lendmart.plans import backfill, layers
from lendmart.sources import feeds, storage
from tests.conftest import data_dir, rows_equal


def test_extreme_arrears_are_defaults(spark):
    rows = [(700.0, 0.01), (1e12, 0.01), (1e300, 1e-10), (10.0, 0.0), (None, 5.0)]
    df = spark.createDataFrame(rows, "overdue double, due double").withColumn("day", F.lit(dt.date(2024, 1, 1)))
    missed = dq.installments_missed(F.col("overdue"), F.col("due"))
    dpd = dq.days_past_due(F.col("overdue"), F.col("day"), dq.first_missed_date(F.col("day"), missed))
    got = df.select(missed.alias("missed"), dq.default_label(dpd, 30).alias("label")).collect()
    assert [r["label"] for r in got] == [1, 1, 1, 0, 0]
    assert [r["missed"] for r in got] == [70_000, 2**31 - 1, 2**31 - 1, 0, 0]


def test_csv_columns_match_by_name_and_new_ones_stay(spark, tmp_path):
    (tmp_path / "a.csv").write_text('k,n,day\n" a, ""b""\nc ",1,2024-01-01\n,x,\n')
    (tmp_path / "b.csv").write_text("day,channel,n,k\n2024-02-01,web,2,z\n")
    got = feeds.read_csv(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")], "k string, n int, day date")
    assert got.columns == ["k", "n", "day", "channel"]
    want = [(' a, "b"\nc ', 1, dt.date(2024, 1, 1), None), (None, None, None, None), ("z", 2, dt.date(2024, 2, 1), "web")]
    rows_equal(got.collect(), want)


def test_column_added_to_a_feed_reaches_bronze(spark, tmp_path):
    feed = feeds.read_feed(spark, data_dir("sf0.001"), presets.LOANS)
    feed.withColumn("channel", F.lit("web")).write.parquet(str(tmp_path / "lms_loan_daily.parquet"))
    grown = feeds.read_feed(spark, str(tmp_path), presets.LOANS)
    layers.bronze_ingest(grown, str(tmp_path / "bronze"), end="2024-03-01")  # one bound alone is that month
    bronze = layers.read_bronze(spark, str(tmp_path / "bronze"), presets.LOANS)
    assert [tuple(r) for r in bronze.select("channel", "snapshot_date").distinct().collect()] == [("web", dt.date(2024, 3, 1))]
    assert len(list((tmp_path / "bronze" / "snapshot_date=2024-03-01").glob("*.parquet"))) == 1


def test_backfill_repeats_what_depends_on_a_rebuilt_table(spark, tmp_path):
    root, out = data_dir("sf0.001"), str(tmp_path / "mart")
    sources, contracts = backfill.source_feeds(spark, root), layers.contracts_from(spark, root)
    steps = [backfill.Step("bronze", presets.LOANS), backfill.Step("silver", presets.LOANS), backfill.Step("gold", presets.LABEL_STORE)]
    paths = layers.MartPaths(out)

    def run(feed, until, end):
        backfill.run_backfill(spark, {**sources, presets.LOANS: feed}, contracts, out, "2024-01-01", end, steps=steps[:until])

    whole = sources[presets.LOANS]
    run(whole, 3, end="2024-02-01")
    run(whole.where("loan_id < 'LN_0x8'"), 1, end="2024-03-01")
    run(whole.where("loan_id < 'LN_0x8'"), 3, end="2024-02-01")
    silver = backfill.read_step_table(spark, paths, steps[1], contracts)
    assert silver.where("loan_id >= 'LN_0x8' AND snapshot_date < '2024-03-01'").isEmpty()
    labels = backfill.read_step_table(spark, paths, steps[2], contracts)
    assert labels.where("loan_id >= 'LN_0x8' AND snapshot_date < '2024-03-01'").isEmpty()
    before = storage.read_marker(spark, paths.marker(steps[1].name))
    backfill.run_backfill(spark, sources, contracts, out, "2024-01-01", "2024-02-01", dpd=60, steps=steps)
    assert storage.read_marker(spark, paths.marker(steps[1].name)) == before
    assert {r["label_def"] for r in backfill.read_step_table(spark, paths, steps[2], contracts).where("snapshot_date < '2024-03-01'").collect()} <= {"60dpd_6mob"}
