"""Training set, information values and scorecards on made-up loans, against plain Python."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from lendmart.plans import monitoring, risk

MONTHS = [dt.date(2023, m, 1) for m in range(1, 13)]


def test_loans_get_the_newest_features_known_when_granted(spark):
    rng = random.Random(1)
    store = {(rng.choice("abc"), rng.choice(MONTHS)): i for i in range(20)}
    store[None, MONTHS[0]] = 99
    loans = [(f"L{i}", rng.choice(["a", "a", "b", "c", "d", None]), MONTHS[-1], rng.choice(MONTHS), i % 2) for i in range(200)]
    frame = spark.createDataFrame(loans, "loan_id string, Customer_ID string, snapshot_date date, decision_date date, label int")
    features = spark.createDataFrame([(*k, v) for k, v in store.items()], "Customer_ID string, snapshot_date date, f int")
    got = {r["loan_id"]: r["f"] for r in risk.features_when_granted(frame, features).collect()}
    for loan, customer, _, day, _ in loans:
        known = [(m, f) for (c, m), f in store.items() if c == customer and c is not None and m <= day]
        assert got[loan] == (max(known)[1] if known else None)
    assert len(got) == len(loans)


def _information(values, labels):
    known = sorted(v for v in values if v is not None)
    cuts = [known[math.ceil(k * len(known) / 10) - 1] for k in range(1, 10)] if known else []
    bins = [None if v is None else sum(v > c for c in cuts) for v in values]
    total = 0.0
    for b in [None, *range(10)]:
        d, g = (sum(x == b and y == label for x, y in zip(bins, labels)) / labels.count(label) or 0.0001 for label in (1, 0))
        total += (g - d) * math.log(g / d)
    return total


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up loans: the more ``risky``, the likelier a default; ``noise`` tells nothing and ``never`` is always missing."""
    rng = random.Random(3)
    data = []
    for _ in range(4000):
        risky = rng.choice([None, *range(8)])
        data.append((int(rng.random() < (0.2 if risky is None else risky / 12)), risky, rng.random(), None, float(rng.random() < 0.5)))
    return data


def _frame(spark, rows):
    return spark.createDataFrame(rows, "label int, risky int, noise double, never double, coin double")


FEATURES = ["risky", "noise", "never", "coin"]


def test_information_values_against_plain_python(spark, rows):
    frame = _frame(spark, rows)
    found = risk.information_values(risk.bin_evidence(frame, FEATURES, monitoring.collected_cuts(frame, FEATURES, risk.BINS)))
    got = {r["feature"]: (r["missing"], r["information_value"]) for r in found.collect()}
    labels = [r[0] for r in rows]
    for i, name in enumerate(FEATURES, 1):
        values = [r[i] for r in rows]
        assert got[name] == (values.count(None), pytest.approx(_information(values, labels), abs=1e-9))
    sound = frame.where("label = 0")
    values = risk.information_values(risk.bin_evidence(sound, FEATURES, monitoring.collected_cuts(sound, FEATURES, risk.BINS)))
    assert {r["information_value"] for r in values.collect()} == {None}


def test_stored_scorecard_ranks_new_loans(spark, rows, tmp_path):
    path = str(tmp_path / "card")
    risk.train_scorecard(_frame(spark, rows[:3000]), FEATURES, path)
    assert {r["feature"] for r in spark.read.parquet(path).collect()} == {None, "risky"}
    scored = risk.score_loans(_frame(spark, rows[3000:]), path).collect()
    bad, good = ([r["probability"] for r in scored if r["label"] == label] for label in (1, 0))
    assert sum((b > g) + (b == g) / 2 for b in bad for g in good) / len(bad) / len(good) > 0.65
    assert abs(sum(bad + good) / len(scored) - len(bad) / len(scored)) < 0.05
    assert len({r["probability"] for r in scored if r["risky"] == 3}) == 1


@pytest.mark.parametrize("label", [None, 0, 1])
def test_scorecard_without_one_of_the_outcomes(spark, rows, tmp_path, label):
    path = str(tmp_path / "card")
    risk.train_scorecard(_frame(spark, [r for r in rows if r[0] == label][:50]), FEATURES, path)
    scores = {r["probability"] for r in risk.score_loans(_frame(spark, rows[:50]), path).collect()}
    assert len(scores) == 1 and {None: lambda p: p == 0.5, 0: lambda p: p < 0.05, 1: lambda p: p > 0.95}[label](scores.pop())
