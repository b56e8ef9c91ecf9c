"""Feature-store monitoring: null profile, summary statistics, drift and quantiles.

Each report is one pass over the feature store: a generator turns every row
into one (column, value) pair per profiled column and the pairs are
aggregated per month and column inside the task that read them (partial
aggregation), so the shuffle carries only a few partial aggregates per
month and column, never the multiplied rows. The drift report also ranks the
baseline month's distinct values per column to find exact cut points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendmart import presets
from lendmart.operators import sketches as sk
from lendmart.operators.contracts import Contract
from lendmart.plans import customers, layers
from lendmart.plans.portfolio import stored_sketches
from lendmart.sources import storage

SNAP = presets.SNAPSHOT_COL
NUMERIC_TYPES = ("integer", "float")


def profiled_columns(contract: Contract) -> list[str]:
    return [c for c, _ in contract.columns if c not in (presets.CUSTOMER_COL, SNAP)]


def numeric_columns(contract: Contract) -> list[str]:
    return [c for c, t in contract.columns if t in NUMERIC_TYPES and c not in (presets.CUSTOMER_COL, SNAP)]


def _store(spark: SparkSession, root: str) -> tuple[DataFrame, Contract]:
    contracts = layers.contracts_from(spark, root)
    return customers.feature_store_plan(spark, root, contracts), layers.gold_contract(contracts, presets.FEATURE_STORE)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _per_column(store: DataFrame, columns: list[str], value_sql, aggregates: str) -> DataFrame:
    """Aggregate each column's values per month.

    Every row is turned into one (column, value) pair per column by a
    ``stack`` generator and aggregated per (month, column) straight away, so
    the pairs never leave the task that read the row: only the partial
    aggregates, a few per month and column, are shuffled. One SQL statement
    covers all columns, and each aggregate stays small enough for code
    generation however many columns there are.
    """
    pairs = ", ".join(f"{_lit(c)}, {value_sql(c)}" for c in columns)
    sql = (
        f"SELECT {SNAP}, column_name, {aggregates} FROM ("
        f"SELECT {SNAP}, stack({len(columns)}, {pairs}) AS (column_name, v) FROM {{store}}"
        f") GROUP BY {SNAP}, column_name"
    )
    return store.sparkSession.sql(sql, store=store)


def null_profile(store: DataFrame, columns: list[str]) -> DataFrame:
    aggs = "count(1) AS rows, count_if(v) AS nulls, CAST(count_if(v) / count(1) AS DOUBLE) AS null_share"
    return _per_column(store, columns, lambda c: f"{_q(c)} IS NULL", aggs)


def feature_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts and shares of each feature-store column per month."""
    store, contract = _store(spark, root)
    return null_profile(store, profiled_columns(contract))


def summary_stats(store: DataFrame, columns: list[str]) -> DataFrame:
    aggs = "count(v) AS non_null, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max"
    return _per_column(store, columns, lambda c: f"CAST({_q(c)} AS DOUBLE)", aggs)


def feature_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of each numeric feature per month."""
    store, contract = _store(spark, root)
    return summary_stats(store, numeric_columns(contract))


QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
QUANTILE_NAMES = ("p25", "p50", "p75", "p90", "p99")


def feature_sketches(store: DataFrame, columns: list[str]) -> DataFrame:
    """Sketches of each column's values per month."""
    return _per_column(store, columns, lambda c: f"CAST({_q(c)} AS DOUBLE)", ", ".join(sk.VALUE_SKETCH))


def approx_feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of each numeric feature per month, from stored sketches."""
    store, contract = _store(spark, root)
    sketches = stored_sketches(feature_sketches(store, numeric_columns(contract)), "feature-sketches")
    out = sk.quantiles(sketches, [SNAP, "column_name"], QUANTILES)
    return out.select(SNAP, "column_name", F.col("n").alias("non_null"), *[F.col("q")[i].alias(n) for i, n in enumerate(QUANTILE_NAMES)])


# --------------------------------------------------------------------- drift

PSI_BINS = 10
PSI_FLOOR = 0.0001


def baseline_cut_points(baseline: DataFrame, columns: list[str], bins: int = PSI_BINS) -> DataFrame:
    """Exact cut points of each column: the values at ranks ceil(k * n / bins), k = 1 .. bins - 1.

    Ranks are computed without gathering a column into one task: the
    distinct (column, value) counts are sorted globally (range-partitioned),
    each sorted partition's per-column total gives the offset of that
    partition, and running sums inside a partition give every value's rank.
    A value emits the cut ranks it covers: the value at rank r is the one
    whose running count first reaches r.
    """
    spark = baseline.sparkSession
    pairs = ", ".join(f"{_lit(c)}, CAST({_q(c)} AS DOUBLE)" for c in columns)
    long = spark.sql(
        f"SELECT column_name, value FROM (SELECT stack({len(columns)}, {pairs}) AS (column_name, value) FROM {{base}}) "
        "WHERE value IS NOT NULL",
        base=baseline,
    )
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    # Materialise the sort so every later step sees the same range partitions.
    ranked = storage.checkpointed(counts.orderBy("column_name", "value").withColumn("part", F.spark_partition_id()))
    per_part = ranked.groupBy("column_name", "part").agg(F.sum("cnt").alias("part_cnt"))
    by_part = Window.partitionBy("column_name").orderBy("part")
    offsets = per_part.select(
        "column_name",
        "part",
        F.coalesce(F.sum("part_cnt").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("part_cnt").over(Window.partitionBy("column_name")).alias("n"),
    )
    # One row per (column, sorted partition): bounded by columns x partitions, not by the data.
    joined = ranked.join(F.broadcast(offsets), ["column_name", "part"])
    within = Window.partitionBy("column_name", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = joined.withColumn("cum", F.col("before") + F.sum("cnt").over(within))
    ks = F.sequence(F.lit(1), F.lit(bins - 1))

    def rank_of(k: Column) -> Column:
        return F.ceil(k * F.col("n") / F.lit(bins))

    covered = F.filter(ks, lambda k: (rank_of(k) > F.col("cum") - F.col("cnt")) & (rank_of(k) <= F.col("cum")))
    return cum.select("column_name", F.explode(covered).alias("k"), "value")


def collected_cuts(baseline: DataFrame, columns: list[str], bins: int) -> dict[str, list[float]]:
    """Each column's cut points in order: at most ``bins - 1`` per column, whatever the size of the data."""
    cuts: dict[str, list[float]] = {}
    for r in sorted(baseline_cut_points(baseline, columns, bins).collect(), key=lambda r: (r["column_name"], r["k"])):
        cuts.setdefault(r["column_name"], []).append(float(r["value"]))
    return cuts


def bin_index(column: str, cuts: list[float]) -> str:
    """SQL for the bin of a column's value: how many cut points it exceeds, NULL for NULL."""
    value = f"CAST({_q(column)} AS DOUBLE)"
    exceeded = " + ".join(f"CAST({value} > CAST('{x!r}' AS DOUBLE) AS INT)" for x in cuts) or "0"
    return f"CASE WHEN {value} IS NOT NULL THEN {exceeded} END"


def drift_psi(store: DataFrame, columns: list[str], baseline_date, bins: int = PSI_BINS) -> DataFrame:
    """Population stability index of each column per month against the baseline month."""
    base = store.where(F.col(SNAP) == F.lit(baseline_date))
    cuts = collected_cuts(base, columns, bins)
    cols = [c for c in columns if c in cuts]
    if not cols:
        return store.sparkSession.createDataFrame([], f"{SNAP} date, column_name string, psi double")

    # One (column, bin) pair per numeric value, counted per month: the pairs are
    # generated and combined inside each scan task, so only the small
    # (month, column, bin) counts are shuffled.
    pairs = ", ".join(f"{_lit(c)}, {bin_index(c, cuts[c])}" for c in cols)
    sql = (
        f"SELECT {SNAP}, column_name, bin, count(1) AS n FROM ("
        f"SELECT {SNAP}, stack({len(cols)}, {pairs}) AS (column_name, bin) FROM {{store}} "
        f"WHERE {SNAP} >= DATE {_lit(str(baseline_date))}"
        f") WHERE bin IS NOT NULL GROUP BY {SNAP}, column_name, bin"
    )
    counts = store.sparkSession.sql(sql, store=store)
    per_column = counts.groupBy(SNAP, "column_name").agg(
        F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("by_bin")
    )
    shares = per_column.select(
        SNAP,
        "column_name",
        F.transform(
            F.sequence(F.lit(0), F.lit(bins - 1)),
            lambda b: F.when(F.coalesce(F.element_at("by_bin", b), F.lit(0)) == 0, F.lit(PSI_FLOOR)).otherwise(
                F.element_at("by_bin", b) / F.col("n")
            ),
        ).alias("share"),
    )
    base_shares = shares.where(F.col(SNAP) == F.lit(baseline_date)).select("column_name", F.col("share").alias("base"))
    later = shares.where(F.col(SNAP) > F.lit(baseline_date))
    # The baseline shares are one row per column: a bounded, tiny table.
    joined = later.join(F.broadcast(base_shares), "column_name")
    terms = F.zip_with("share", "base", lambda a, b: (a - b) * F.log(a / b))
    psi = F.aggregate(terms, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return joined.select(SNAP, "column_name", psi.alias("psi"))


def feature_drift_psi(spark: SparkSession, root: str) -> DataFrame:
    """Population stability index of each numeric feature per month against the first month."""
    store, contract = _store(spark, root)
    # The store is read twice (baseline cut points, then every month): keep one copy.
    store = storage.checkpointed(store)
    return drift_psi(store, numeric_columns(contract), presets.BACKFILL_START)

