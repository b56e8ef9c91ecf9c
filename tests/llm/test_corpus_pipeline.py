"""The stages of the corpus pipeline on made-up documents with repeated and missing ids, and a whole run."""

import random
from collections import Counter

import corpus_pipeline
import pytest
from lendmart.llm import mixing
from tests.conftest import data_dir


def test_duplicate_stages_keep_one_row_of_each_group(spark, tmp_path):
    one, two, three = (" ".join(f"{w}{i}" for i in range(40)) for w in "abc")
    # Id 1 has two texts, one of them a copy of document 2; one row comes three times; copies without an id.
    rows = [(1, one), (1, two), (2, two), (3, three), (3, three), (3, three), (None, "x y z"), (None, "x y z")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert Counter(map(tuple, exact.collect())) == Counter([(1, one), (2, two), (3, three), (None, "x y z")])
    near = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert Counter(map(tuple, near.collect())) == Counter([(1, one), (1, two), (3, three), (None, "x y z")])


def test_mix_counts_rows_not_ids(spark, tmp_path):
    rng = random.Random(4)
    # A third of the rows has no id, a third shares ids by four.
    rows = [(None if i % 3 == 0 else i // 12 if i % 3 == 1 else 1000 + i, f"t{i} " + "w " * rng.randrange(1, 60), rng.choice(["a", "b", "c"])) for i in range(900)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    taken = Counter()
    for r in corpus_pipeline.mix(spark, docs, "").collect():
        taken[r["source"]] += len(r["text"].split())
    targets = {r["source"]: r["target"] for r in mixing.mix_sources(docs.withColumn("source", docs["source"])).withColumnRenamed("doc_id", "_i").join(
        docs.selectExpr("doc_id AS _i", "source").where("_i >= 1000"), "_i").select("source", "target").distinct().collect()}
    assert taken == {s: pytest.approx(t, abs=1) for s, t in targets.items()}


def test_whole_run_encodes_what_the_stages_keep(spark):
    root = data_dir("sf0.001")
    documents = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, root).collect()
    assert 0 < len({r["doc_id"] for r in rows}) < len(documents) and max(Counter(r["doc_id"] for r in rows).values()) <= 2
    assert {r["doc_id"] for r in rows} <= documents.keys() and all(r["ids"] for r in rows)
