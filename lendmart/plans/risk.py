"""Default risk: labelled loans with the features known when they were granted, and a scorecard learned from them.

A scorecard cuts every numeric feature into ten bins of equal size and one for missing values. Each
bin has a weight of evidence, the log ratio of its shares of sound and of defaulted loans, and
a logistic regression weighs the features. The result is a small table of points that are
added up per loan, so later loans are scored by a projection, without training again.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendmart import presets
from lendmart.operators.delinquency import label_rows, with_delinquency
from lendmart.operators.skew import join_one_per_key
from lendmart.plans import customers, inputs, layers, monitoring
from lendmart.plans.ledger import LABEL_INPUTS
from lendmart.sources import storage

LOAN, CUST, SNAP = presets.LOAN_COL, presets.CUSTOMER_COL, presets.SNAPSHOT_COL
BINS = 10
#: Taken for a bin's share of the defaulted or sound loans when it holds none.
LEAST_SHARE = 0.0001
#: Features that tell less are left out of the scorecard.
LEAST_INFORMATION = 0.02
#: Strength of the regression's penalty on large weights.
PENALTY = 0.01
CUTOFF = dt.date(2024, 3, 1)


def features_when_granted(loans: DataFrame, store: DataFrame) -> DataFrame:
    """Add to each loan its customer's newest store row dated up to ``decision_date``, NULL where there is none.

    Customers are looked up once per decision date, so one with very many loans is no hot key.
    """
    keys = [CUST, "decision_date"]
    asked = loans.where(F.col(CUST).isNotNull()).select(*keys).distinct()
    known = store.select(CUST, F.col(SNAP).alias("decision_date"), F.col(SNAP).alias("_known"))
    so_far = Window.partitionBy(CUST).orderBy("decision_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    dated = asked.withColumn("_known", F.lit(None).cast("date")).withColumn("_asked", F.lit(True)).unionByName(known.withColumn("_asked", F.lit(False)))
    newest = dated.withColumn("_known", F.max("_known").over(so_far)).where("_asked AND _known IS NOT NULL").drop("_asked")
    found = newest.join(store.withColumnRenamed(SNAP, "_known"), [CUST, "_known"]).drop("_known")
    packed = found.select(F.struct(*keys).alias("_key"), *[c for c in store.columns if c not in (CUST, SNAP)])
    return join_one_per_key(loans.withColumn("_key", F.struct(*keys)), packed, "_key", how="left", wide=True).drop("_key")


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Every loan of the label store with the features that were known when it was granted.

    ``snapshot_date`` is when the outcome became known, ``decision_date`` the month the loan began. The 88 features
    are those of the feature store. Written to a table and read back.
    """
    ledger = with_delinquency(inputs.latest_ledger(spark, root, columns=LABEL_INPUTS))
    labelled = label_rows(ledger, presets.DEFAULT_DPD, presets.DEFAULT_MOB)
    loans = labelled.select(LOAN, CUST, SNAP, F.add_months(SNAP, -presets.DEFAULT_MOB).alias("decision_date"), "label")
    path = f"{storage.new_run_folder(spark, 'training-set')}/gold/training_set"
    features_when_granted(loans, customers.feature_store(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def numeric_features(spark: SparkSession, root: str) -> list[str]:
    return monitoring.numeric_columns(layers.gold_contract(layers.contracts_from(spark, root), presets.FEATURE_STORE))


def bin_evidence(rows: DataFrame, columns: list[str], cuts: dict[str, list[float]]) -> DataFrame:
    """``feature, bin, n, good, bad`` of every bin with rows; ``good`` and ``bad`` are its shares of labels 0 and 1.

    The bin of missing values is NULL. Shares are NULL where the label doesn't occur at all.
    """
    pairs = ", ".join(f"'{c}', {monitoring.bin_index(c, cuts.get(c, []))}" for c in columns)
    counts = rows.selectExpr("label", f"stack({len(columns)}, {pairs}) AS (feature, bin)").groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("defaults")
    )
    all_bins = Window.partitionBy("feature")  # at most eleven rows
    share = lambda part: F.greatest(F.try_divide(part, F.sum(part).over(all_bins)), F.lit(LEAST_SHARE))
    present = lambda part: F.when(F.sum(part).over(all_bins) > 0, share(part))
    return counts.select("feature", "bin", "n", present(F.col("n") - F.col("defaults")).alias("good"), present(F.col("defaults")).alias("bad"))


def information_values(evidence: DataFrame) -> DataFrame:
    """``feature, missing, information_value``: how well a feature's bins separate defaulted from sound loans."""
    term = (F.col("good") - F.col("bad")) * F.log(F.col("good") / F.col("bad"))
    return evidence.groupBy("feature").agg(
        F.coalesce(F.sum(F.when(F.col("bin").isNull(), F.col("n"))), F.lit(0)).alias("missing"), F.sum(term).alias("information_value")
    )


def feature_information_value(spark: SparkSession, root: str) -> DataFrame:
    """Information value of each numeric feature over the whole training set."""
    rows, columns = training_set(spark, root), numeric_features(spark, root)
    found = information_values(bin_evidence(rows, columns, monitoring.collected_cuts(rows, columns, BINS)))
    # A table without loans has features all the same.
    named = spark.createDataFrame([(c,) for c in columns], "feature string")
    return named.join(found, "feature", "left").select("feature", F.coalesce("missing", F.lit(0)).alias("missing"), "information_value")


def train_scorecard(rows: DataFrame, columns: list[str], path: str) -> None:
    """Learn a scorecard from rows with ``label`` and store it: ``feature``, its ``cuts``, and ``points`` per bin.

    The last of the points are for missing values; the feature NULL has the base points that every loan gets. If one of
    the labels doesn't occur, all loans get the same points.
    """
    spark = rows.sparkSession
    cuts = monitoring.collected_cuts(rows, columns, BINS)
    evidence: dict[str, dict] = {}
    information: dict[str, float] = {}
    for r in bin_evidence(rows, columns, cuts).collect():  # at most eleven bins per feature
        if r["good"] and r["bad"]:
            weight = math.log(r["bad"] / r["good"])
            evidence.setdefault(r["feature"], {})[r["bin"]] = weight
            information[r["feature"]] = information.get(r["feature"], 0.0) + (r["bad"] - r["good"]) * weight
    used = sorted(c for c in columns if information.get(c, 0.0) >= LEAST_INFORMATION)
    points = {c: [evidence[c].get(b, 0.0) for b in [*range(BINS), None]] for c in used}
    card = [(c, cuts.get(c, []), points[c]) for c in used]
    defaults, n = rows.agg(F.sum("label"), F.count(F.lit(1))).first()
    base = math.log(((defaults or 0) + 0.5) / (n - (defaults or 0) + 0.5))
    if card:
        inputs_ = array_to_vector(F.array(*[F.expr(_points_sql(*entry)) for entry in card]))
        fitted = LogisticRegression(regParam=PENALTY, standardization=False).fit(rows.select(inputs_.alias("features"), F.col("label").cast("double")))
        card = [(c, at, [weight * p for p in values]) for (c, at, values), weight in zip(card, fitted.coefficients.tolist())]
        base = fitted.intercept
    schema = "feature string, cuts array<double>, points array<double>"
    spark.createDataFrame([*card, (None, [], [base])], schema).coalesce(1).write.mode("overwrite").parquet(path)


def _points_sql(feature: str, cuts: list[float], points: list[float]) -> str:
    """SQL for the points of a feature's value.

    Cut points are compared by a lambda: written out for all features, the code would exceed what Spark compiles.
    """
    listed = lambda values: f"array({', '.join(f'{v!r}D' for v in values)})"
    exceeded = f"size(filter(CAST({listed(cuts)} AS array<double>), cut -> CAST(`{feature}` AS DOUBLE) > cut))"
    return f"element_at({listed(points)}, if(`{feature}` IS NULL, {BINS}, {exceeded}) + 1)"


def score_loans(rows: DataFrame, path: str) -> DataFrame:
    """Add ``probability``, the chance of default by the scorecard stored at ``path``."""
    card = rows.sparkSession.read.parquet(path).collect()  # one row per feature
    terms = [_points_sql(*r) if r["feature"] else f"{r['points'][0]!r}D" for r in sorted(card, key=lambda r: r["feature"] or "")]
    return rows.withColumn("probability", F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))"))


def default_risk_scores(spark: SparkSession, root: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Learn from loans whose outcome was known by ``cutoff`` and score those granted since."""
    rows = training_set(spark, root)
    path = f"{storage.new_run_folder(spark, 'scorecard')}/gold/scorecard"
    train_scorecard(rows.where(F.col(SNAP) <= F.lit(cutoff)), numeric_features(spark, root), path)
    return score_loans(rows.where(F.col("decision_date") >= F.lit(cutoff)), path).select(LOAN, SNAP, "label", "probability")
