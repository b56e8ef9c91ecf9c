"""Deliveries with damaged records, new columns and many batches, and monthly sketches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendmart import presets
from lendmart.operators import sketches as sk
from lendmart.plans import ingest, inputs
from lendmart.sources import feeds, storage
from tests.conftest import data_dir, rows_equal

JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))


def test_damaged_csv_records_are_kept_apart(spark, tmp_path):
    # Deliberately damaged records, made up for the test.
    lines = ["k,v,d", "a,1.5,2024-01-01", "b,n/a,2024-01-01", '"c,', '""x""",2,', "d,1", "e,1,2024-13-01", 'f,1,2024-01-01,x,"a,b"', ",,", '"g",3,"2024-01-02"']
    (tmp_path / "in.csv").write_text("\n".join(lines) + "\n")
    sound, damaged = feeds.read_checked_csv(spark, str(tmp_path / "in.csv"), "k string, v double, d date")
    assert sorted((r["k"] or "" for r in sound.select("k").collect())) == ["", "a", 'c,\n"x"', "g"]
    rows_equal(sound.collect(), [("a", 1.5, JAN), ('c,\n"x"', 2.0, None), (None, None, None), ("g", 3.0, dt.date(2024, 1, 2))])
    rows_equal(
        damaged.select("k", "fields", "reason", "record").collect(),
        [("b", 3, "bad_value", lines[2]), ("d", 2, "too_few_fields", "d,1"), ("e", 3, "bad_value", lines[6]), ("f", 5, "too_many_fields", lines[7])],
    )


def test_csv_load_is_repeatable(spark, tmp_path):
    names = [f.split()[0] for f in presets.RAW_SCHEMAS[presets.ATTRIBUTES].split(", ")]
    (tmp_path / "in.csv").write_text(",".join(names) + "\nA,Ada,30,1,x,2024-01-01\nA,Ada,30,1,x,2023-01-15\nB,Bo,31\nC,Cy,31,2,y,soon\n")
    load = lambda name: ingest.load_csv(spark, presets.ATTRIBUTES, str(tmp_path / "in.csv"), str(tmp_path / "bronze"), str(tmp_path / "bad"), name)
    for name in ("one", "one", "two"):
        rows_equal(load(name).collect(), [("B", 3, "too_few_fields", "B,Bo,31"), ("C", 6, "bad_value", "C,Cy,31,2,y,soon")])
    assert spark.read.parquet(str(tmp_path / "bronze")).count() == 1 and spark.read.parquet(str(tmp_path / "bad")).count() == 4


def test_column_that_only_a_later_file_has_reaches_bronze(spark, tmp_path):
    feed = inputs.raw_feed(spark, data_dir("sf0.001"), presets.LOANS)
    folder = str(tmp_path / f"{presets.LOANS}.parquet")
    feed.where("snapshot_date < '2024-01-01'").coalesce(1).write.parquet(folder)
    feed.where("snapshot_date >= '2024-01-01'").coalesce(1).withColumn("channel", F.lit("web")).write.mode("append").parquet(folder)
    bronze = ingest.bronze_ingest_loans(spark, str(tmp_path))
    found = {tuple(r) for r in bronze.select("channel", F.year("snapshot_date")).distinct().collect()}
    assert found == {(None, 2023), ("web", 2024)}


def test_undated_writes_leave_few_files_and_replace_other_columns(spark, tmp_path):
    path = str(tmp_path / "t")
    days = spark.range(4000).repartition(8).select("id", F.date_add(F.lit(JAN), (F.col("id") % 40).cast("int")).alias("snapshot_date"))
    assert storage.append_rows(days, path) == 4000
    assert len(list((tmp_path / "t").glob("*/*.parquet"))) == 40
    assert storage.overwrite_table(days.select(F.lit("x").alias("other"), "snapshot_date").where("id < 80"), path) == 80
    table = spark.read.parquet(path)
    assert table.columns == ["other", "snapshot_date"] and table.count() == 80


def test_sketches_answer_for_any_range(spark):
    rows = spark.range(60_000).select(
        F.when(F.col("id") % 10 < 3, "pool").when(F.col("id") % 1000 < 999, F.concat(F.lit("c"), F.col("id") % 20_011)).alias("Customer_ID"),
        F.add_months(F.lit(JAN), (F.col("id") % 3).cast("int")).alias("snapshot_date"),
        "id",
    )
    some = rows.where(F.col("snapshot_date") < F.lit(MAR))
    stored = sk.customer_sketches(rows).where(F.col("snapshot_date") < F.lit(MAR))
    got = sk.distinct_customers(stored, []).first()
    exact = some.agg(F.count(F.lit(1)), F.count_distinct("Customer_ID")).first()
    assert got["rows"] == exact[0] and abs(got["customers"] / exact[1] - 1) < 0.03
    heavy = sk.frequent_customers(stored, 0.01).collect()
    assert [r["Customer_ID"] for r in heavy] == ["pool"] and abs(heavy[0]["share_estimate"] - 0.3) < 0.001
    values = sk.value_sketches(rows, F.when(F.col("snapshot_date") < F.lit(MAR), F.col("id")))
    q = sk.quantiles(values, [], [0.1, 0.5, 0.99]).first()
    assert q["n"] == exact[0] and all(abs(v / 60_000 - share) < 0.01 for v, share in zip(q["q"], [0.1, 0.5, 0.99]))
    assert {r["snapshot_date"]: r["q"] is None for r in sk.quantiles(values, ["snapshot_date"], [0.5]).collect()} == {JAN: False, FEB: False, MAR: True}
