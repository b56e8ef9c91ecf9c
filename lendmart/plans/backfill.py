"""Backfill: build all ten mart tables for a range of months, restartably.

The run is ten steps, one per table, in layer order (four bronze feeds,
four silver tables, then the label and feature stores). Each step writes
all months of its table in one job, and each month is replaced, so a step
can always be run again. A step records a marker with the run parameters
once its write has committed; before it starts, the marker is set to
``running``. A restarted run with the same parameters skips steps whose
marker says done and redoes the others, so a stop at any point (even
during a write) ends, after a restart, in the same tables as one
uninterrupted run; restarting a finished run changes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart import presets
from lendmart.operators import digests, snapshots
from lendmart.plans import histories, layers
from lendmart.sources import feeds as sources
from lendmart.sources import storage

DateLike = dt.date | str
log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Step:
    layer: str
    table: str

    @property
    def name(self) -> str:
        return f"{self.layer}.{self.table}"


def backfill_steps() -> list[Step]:
    feeds = [presets.LOANS, presets.FINANCIALS, presets.ATTRIBUTES, presets.CLICKSTREAM]
    return (
        [Step("bronze", t) for t in feeds]
        + [Step("silver", t) for t in feeds]
        + [Step("gold", presets.LABEL_STORE), Step("gold", presets.FEATURE_STORE)]
    )


def dependents(step: Step) -> list[Step]:
    """The steps that read a step's table, directly or through others."""
    if step.layer == "bronze":
        silver = Step("silver", step.table)
        return [silver, *dependents(silver)]
    if step.layer == "silver":
        return [Step("gold", presets.LABEL_STORE if step.table == presets.LOANS else presets.FEATURE_STORE)]
    return []


def step_path(paths: layers.MartPaths, step: Step) -> str:
    if step.layer == "bronze":
        return paths.bronze(step.table)
    if step.layer == "silver":
        return paths.silver(step.table)
    return paths.gold(step.table)


def read_step_table(spark: SparkSession, paths: layers.MartPaths, step: Step, contracts) -> DataFrame:
    path = step_path(paths, step)
    if step.layer == "bronze":
        return layers.read_bronze(spark, path, step.table)
    if step.layer == "silver":
        extra = f"{presets.EXPORT_TS_COL} timestamp" if step.table == presets.LOANS else None
        return layers.read_silver(spark, path, layers.silver_contract(contracts, step.table), extra)
    return layers.read_silver(spark, path, layers.gold_contract(contracts, step.table))


def stored_digests(spark: SparkSession, paths: layers.MartPaths, table: str) -> dict[dt.date, digests.Digest]:
    """Digests of the delivered months that a bronze table was built from."""
    marker = storage.read_marker(spark, paths.marker(f"digests.{table}")) or {}
    return {dt.date.fromisoformat(month): (n, total) for month, (n, total) in marker.items()}


def record_digests(
    spark: SparkSession, paths: layers.MartPaths, table: str, months: Sequence[dt.date], found: Mapping[dt.date, digests.Digest]
) -> None:
    """Replace the recorded digests of ``months``; a month without rows has none."""
    if not months:
        return
    kept = {m: d for m, d in stored_digests(spark, paths, table).items() if m not in months} | {m: found[m] for m in months if m in found}
    storage.write_marker(spark, paths.marker(f"digests.{table}"), {str(m): d for m, d in kept.items()})


def ingest_months(spark: SparkSession, feed: DataFrame, table: str, paths: layers.MartPaths, months: Sequence[dt.date]) -> None:
    """Replace months of a bronze table and record what they were delivered with.

    Digests are taken from the stored rows: gathered during the write, they would take longer than the write itself.
    """
    storage.replace_months(snapshots.dates_filter(feed, months), paths.bronze(table), months)
    record_digests(spark, paths, table, months, digests.month_digests(layers.read_bronze(spark, paths.bronze(table), table, months), months))


def run_step(
    spark: SparkSession,
    step: Step,
    feeds: Mapping[str, DataFrame],
    contracts,
    paths: layers.MartPaths,
    start: DateLike,
    end: DateLike,
    dpd: int,
    mob: int,
) -> None:
    """Build one table for the months of ``start``..``end``."""
    months = snapshots.month_starts(start, end)
    if step.layer == "bronze":
        ingest_months(spark, feeds[step.table], step.table, paths, months)
    elif step.layer == "silver":
        if step.table == presets.CLICKSTREAM and months:
            histories.forget_history(spark, paths, months[0])
        bronze = layers.read_bronze(spark, paths.bronze(step.table), step.table, months)
        contract = layers.silver_contract(contracts, step.table)
        layers.silver_refine(spark, step.table, bronze, contract, paths.silver(step.table), start, end)
    elif step.table == presets.LABEL_STORE:
        ledger = read_step_table(spark, paths, Step("silver", presets.LOANS), contracts)
        contract = layers.gold_contract(contracts, presets.LABEL_STORE)
        layers.label_store_job(ledger, contract, paths.gold(presets.LABEL_STORE), start, end, dpd, mob)
    elif step.table == presets.FEATURE_STORE:
        fin, attr, clicks = (
            read_step_table(spark, paths, Step("silver", t), contracts)
            for t in (presets.FINANCIALS, presets.ATTRIBUTES, presets.CLICKSTREAM)
        )
        contract = layers.gold_contract(contracts, presets.FEATURE_STORE)
        layers.feature_store_job(fin, attr, clicks, contract, paths.gold(presets.FEATURE_STORE), start, end)
        if months:
            histories.advance_history(spark, paths, contracts, months[-1])
    else:
        raise ValueError(f"unknown step {step.name}")


def run_backfill(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    contracts,
    out_root: str,
    start: DateLike = presets.BACKFILL_START,
    end: DateLike = presets.BACKFILL_END,
    dpd: int = presets.DEFAULT_DPD,
    mob: int = presets.DEFAULT_MOB,
    steps: Sequence[Step] | None = None,
) -> DataFrame:
    """Build (or finish building) the mart under ``out_root``; returns the row-count report.

    A step is skipped if it is done for the same parameters and no table it reads has been built since.

    Failures raise; nothing is logged and skipped.
    """
    paths = layers.MartPaths(out_root)
    months = {"start": str(snapshots.as_date(start)), "end": str(snapshots.as_date(end))}
    for step in steps or backfill_steps():
        params = {**months, "dpd": dpd, "mob": mob} if step.table == presets.LABEL_STORE else months
        marker = paths.marker(step.name)
        if storage.read_marker(spark, marker) == {**params, "state": "done"}:
            log.info("backfill %s: already done for %s", step.name, params)
            continue
        log.info("backfill %s: building %s to %s", step.name, params["start"], params["end"])
        storage.write_marker(spark, marker, {**params, "state": "running"})
        for later in dependents(step):
            storage.write_marker(spark, paths.marker(later.name), {"state": "outdated"})
        run_step(spark, step, feeds, contracts, paths, start, end, dpd, mob)
        storage.write_marker(spark, marker, {**params, "state": "done"})
    return row_count_report(spark, paths, contracts)


def refresh_late_clickstream(
    spark: SparkSession, delivery: DataFrame, contracts, out_root: str, month: DateLike, end: DateLike = presets.BACKFILL_END
) -> None:
    """Bring a built mart up to date after a clickstream ``month`` was delivered late.

    The month is replaced in bronze and silver, then the feature store from
    this month to ``end``, whose history it changes. Nothing else is written. Until a table is up to date its step
    counts as outdated, so a stopped refresh is finished by running it or the backfill again.
    """
    paths, feeds = layers.MartPaths(out_root), {presets.CLICKSTREAM: delivery}
    first = Step("bronze", presets.CLICKSTREAM)
    steps = [(first, month), *((step, end if step.layer == "gold" else month) for step in dependents(first))]
    for step, _ in steps[1:]:
        before = storage.read_marker(spark, paths.marker(step.name)) or {}
        storage.write_marker(spark, paths.marker(step.name), {**before, "state": "outdated"})
    for step, until in steps:
        run_step(spark, step, feeds, contracts, paths, month, until, presets.DEFAULT_DPD, presets.DEFAULT_MOB)
        # Done for the range that it was built for.
        built = storage.read_marker(spark, paths.marker(step.name)) or {}
        storage.write_marker(spark, paths.marker(step.name), {**built, "state": "done"})


def row_count_report(spark: SparkSession, paths: layers.MartPaths, contracts) -> DataFrame:
    """Rows per layer, table and month of the ten mart tables."""
    frames = []
    for step in backfill_steps():
        df = read_step_table(spark, paths, step, contracts)
        counts = df.groupBy(presets.SNAPSHOT_COL).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        frames.append(counts.select(F.lit(step.layer).alias("layer"), F.lit(step.table).alias("table_name"), presets.SNAPSHOT_COL, "row_count"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def source_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: sources.read_feed(spark, root, t) for t in presets.FEEDS}


def backfill_run(spark: SparkSession, root: str) -> DataFrame:
    """Build all ten tables for 2023-01 to 2024-12 into a fresh mart and report row counts."""
    out_root = storage.new_run_folder(spark, "backfill")
    return run_backfill(spark, source_feeds(spark, root), layers.contracts_from(spark, root), out_root)
