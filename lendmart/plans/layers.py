"""Table-level jobs of the mart: bronze ingest, silver refine, label and feature stores.

Each job handles any range of months in one plan and one write. Dated runs
replace exactly their months (and clear months whose input vanished);
undated runs append (bronze) or replace the whole table (silver, gold).
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lendmart import presets
from lendmart.functions.cleaning import FEED_RULES
from lendmart.operators import contracts as ct
from lendmart.operators import dedup, snapshots
from lendmart.operators.delinquency import label_store_rows
from lendmart.operators.features import dealt_by_customer
from lendmart.operators.features import feature_store as build_feature_store
from lendmart.sources import feeds, storage

DateLike = dt.date | str
log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MartPaths:
    """Folder layout of one mart: one folder per layer and table."""

    root: str

    def bronze(self, table: str) -> str:
        return f"{self.root}/bronze/{table}"

    def silver(self, table: str) -> str:
        return f"{self.root}/silver/{table}"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    def state(self, table: str) -> str:
        """What one run stores for the next."""
        return f"{self.root}/state/{table}"

    def marker(self, step: str) -> str:
        return f"{self.root}/_steps/{step}"


# ---------------------------------------------------------------- contracts


def contracts_from(spark: SparkSession, source_root: str) -> dict[tuple[str, str], ct.Contract]:
    """The mart's contracts as declared now; read them once and pass them to the jobs of a run."""
    return ct.load_contracts(feeds.read_config(spark, source_root, presets.COLUMN_CONTRACTS))


def silver_contract(contracts, table: str) -> ct.Contract:
    return contracts[(table, "silver")]


def gold_contract(contracts, table: str) -> ct.Contract:
    return contracts[(table, "gold")]


# ------------------------------------------------------------------- bronze


def raw_column_order(table: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in presets.RAW_SCHEMAS[table].split(",")]


def bronze_ingest(
    feed: DataFrame,
    path: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> dict[dt.date, int] | int:
    """Land a feed in bronze, values unchanged.

    With a range (one bound alone is that month), only rows dated on its month starts are written and those
    months are replaced (re-running gives the same rows). Without one, every
    row is appended (a full load), so running it twice doubles the rows.
    """
    if start is None and end is None:
        return storage.append_rows(feed, path)
    months = snapshots.month_starts(start or end, end or start)
    return storage.replace_months(snapshots.dates_filter(feed, months), path, months)


def read_bronze(spark: SparkSession, path: str, table: str, months: Sequence[dt.date] | None = None) -> DataFrame:
    """Bronze as written, with columns added by later deliveries merged in.

    With ``months`` only their files are opened.
    """
    try:
        df = feeds.read_table(spark, path, merge_schema=True) if months is None else feeds.read_months(spark, path, months)
    except AnalysisException:
        # Not written yet, or written with no rows: no files to take a schema from.
        df = None
    if df is None:
        return spark.createDataFrame([], presets.RAW_SCHEMAS[table])
    declared = raw_column_order(table)
    return df.select(*[c for c in declared if c in df.columns], *[c for c in df.columns if c not in declared])


# ------------------------------------------------------------------- silver


def clean_feed(df: DataFrame, table: str, contract: ct.Contract) -> DataFrame:
    """Apply the feed's cleaning rules, then conform declared types (undeclared columns pass)."""
    ct.require_columns(df, contract)
    return ct.conform_types(ct.apply_rules(df, FEED_RULES.get(table, ())), contract)


def one_per_key(df: DataFrame, contract: ct.Contract) -> DataFrame:
    """The copy of each key that silver keeps: the latest export where rows carry an
    export time, else the copy that sorts first by the declared columns."""
    if presets.EXPORT_TS_COL in df.columns:
        return dedup.latest_version(df, contract.keys, presets.EXPORT_TS_COL)
    return dedup.first_by_columns(df, contract.keys, contract.names)


def refine(df: DataFrame, table: str, contract: ct.Contract) -> DataFrame:
    """Cleaned, typed rows with one row per key."""
    return one_per_key(clean_feed(df, table, contract), contract)


def silver_refine(
    spark: SparkSession,
    table: str,
    bronze: DataFrame,
    contract: ct.Contract,
    path: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
    months: Sequence[dt.date] | None = None,
) -> list[tuple[str, dt.date | None, int, int, int]]:
    """Build silver for a range of months, or for ``months``, and report the rows dropped as duplicates.

    Returns ``(table, month, rows_in, rows_out, dropped)`` per month. With no range the whole table is replaced, every
    date included, and reported as one entry without a month.
    """
    ct.require_columns(bronze, contract)
    if months is None and start is None and end is None:
        obs = Observation(f"silver_in_{table}")
        rows = bronze.observe(obs, F.count(F.lit(1)).alias("rows"))
        kept = storage.overwrite_table(refine(rows, table, contract), path)
        n_in = int(storage.observed(obs).get("rows", 0) or 0)
        log.info("%s: %d rows in, %d kept, %d dropped as duplicates", table, n_in, kept, n_in - kept)
        return [(table, None, n_in, kept, n_in - kept)]
    months = snapshots.month_starts(start or end, end or start) if months is None else months
    rows = snapshots.dates_filter(bronze, months)
    # Of a stored table this reads no data, only how many rows its files have.
    rows_in = dict.fromkeys(months, 0) | {month: int(n) for month, n in rows.groupBy(presets.SNAPSHOT_COL).count().collect()}
    out = storage.replace_months(refine(rows, table, contract), path, months)
    audit = [(table, m, rows_in[m], out[m], rows_in[m] - out[m]) for m in months if rows_in[m] or out[m]]
    for _, month, n_in, n_out, dropped in audit:
        log.info("%s %s: %d rows in, %d kept, %d dropped as duplicates", table, month, n_in, n_out, dropped)
    return audit


def read_silver(spark: SparkSession, path: str, contract: ct.Contract, extra: str | None = None) -> DataFrame:
    """Silver with its declared schema (plus any undeclared columns named in ``extra``)."""
    schema = contract.schema
    if extra:
        for field in spark.createDataFrame([], extra).schema.fields:
            schema = schema.add(field)
    df = feeds.read_table(spark, path, schema=schema)
    return df.select(*schema.fieldNames())


def read_batches(spark: SparkSession, path: str, table: str, contract: ct.Contract, months: Sequence[dt.date]) -> DataFrame:
    """Every row that batches wrote to a silver table's ``months``, with its batch number.

    Columns that only some batches have are kept and read NULL elsewhere.
    """
    rows = feeds.read_months(spark, path, months)
    if rows is None:
        raw = StructType.fromDDL(presets.RAW_SCHEMAS[table])
        passed = [f for f in raw if f.name not in contract.names]
        return spark.createDataFrame([], StructType([*contract.schema, *passed, StructField(storage.BATCH_COL, IntegerType())]))
    return rows.select(*contract.names, *[F.col(f"`{c}`") for c in rows.columns if c not in contract.names])


def read_merged(spark: SparkSession, path: str, table: str, contract: ct.Contract, months: Sequence[dt.date]) -> DataFrame:
    """A silver table written batch by batch, one row per key whatever the order of the batches."""
    return one_per_key(read_batches(spark, path, table, contract, months).drop(storage.BATCH_COL), contract)


# --------------------------------------------------------------------- gold


def label_store_job(
    ledger: DataFrame,
    contract: ct.Contract,
    path: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
    dpd: int = presets.DEFAULT_DPD,
    mob: int = presets.DEFAULT_MOB,
    months: Sequence[dt.date] | None = None,
) -> dict[dt.date, int] | int:
    """Write the label store of one definition from the silver ledger, for a range of months, for ``months`` or whole."""
    labels = lambda rows: ct.conform_types(label_store_rows(rows, dpd, mob), contract, keep_undeclared=False)
    if months is None and start is None and end is None:
        return storage.overwrite_table(labels(ledger), path)
    months = snapshots.month_starts(start or end, end or start) if months is None else months
    return storage.replace_months(labels(snapshots.dates_filter(ledger, months)), path, months)


def feature_store_job(
    financials: DataFrame,
    attributes: DataFrame,
    clickstream: DataFrame,
    contract: ct.Contract,
    path: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
    months: Sequence[dt.date] | None = None,
) -> dict[dt.date, int] | int:
    """Write the feature store for a range of months, for ``months`` or whole.

    The clickstream history is read up to the last month, with no lower
    bound, so early months of the history still count.
    """
    if months is None and start is None and end is None:
        return storage.overwrite_table(build_feature_store(financials, attributes, dealt_by_customer(clickstream), contract), path)
    months = snapshots.month_starts(start or end, end or start) if months is None else months
    fin, attr = (snapshots.dates_filter(df, months) for df in (financials, attributes))
    clicks = snapshots.history_filter(clickstream, max(months)) if months else clickstream.limit(0)
    return storage.replace_months(build_feature_store(fin, attr, dealt_by_customer(clicks), contract), path, months)
