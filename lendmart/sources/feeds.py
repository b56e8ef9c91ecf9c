"""Readers for the raw feeds, the configuration tables and layer tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lendmart import presets
from lendmart.sources import storage


def feed_path(root: str, table: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{table}.{fmt}"


def with_declared_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns by name: declared ones first and typed, then any the feed has gained, as they are."""
    typed = [(F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema]
    return df.select(*typed, *[F.col(f"`{c}`") for c in df.columns if c not in schema.fieldNames()])


def read_feed(spark: SparkSession, root: str, table: str, fmt: str = "parquet", gained: bool = True) -> DataFrame:
    """Read a raw feed by column name, with declared types for the declared columns.

    With ``gained``, columns that any of the feed's files has beside the declared ones are kept,
    NULL in files without them; finding them takes a look at every file's footer. A declared column that a
    file lacks reads NULL. ``fmt`` is ``parquet`` or ``csv`` (headered); both give the same columns.
    """
    schema = StructType.fromDDL(presets.RAW_SCHEMAS[table])
    if fmt == "csv":
        return read_csv(spark, feed_path(root, table, "csv"), schema)
    path = feed_path(root, table, fmt)
    if not gained:
        return spark.read.schema(schema).parquet(path)
    delivered = spark.read.option("mergeSchema", True).parquet(path).schema
    return spark.read.schema(StructType([*schema, *(f for f in delivered if f.name not in schema.fieldNames())])).parquet(path)


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: StructType | str | None = None) -> DataFrame:
    """Read headered CSV deliveries by column name; with no schema, types are inferred.

    Each path is one delivery with a column order of its own; columns missing from some
    read NULL there. Text comes back as it was written, but empty text is NULL.
    """
    reader = spark.read.options(
        header=True, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    deliveries = [paths] if isinstance(paths, str) else paths
    if schema is None:
        frames = [reader.option("inferSchema", True).csv(p) for p in deliveries]
    else:
        frames = [reader.csv(p) for p in deliveries]
        frames = [df.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns]) for df in frames]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    if schema is None:
        return merged
    return with_declared_types(merged, StructType.fromDDL(schema) if isinstance(schema, str) else schema)


def read_checked_csv(spark: SparkSession, path: str, schema: StructType | str) -> tuple[DataFrame, DataFrame]:
    """A headered CSV delivery with the columns of ``schema`` in order: its sound records, and its damaged ones.

    A record is damaged when it has too many or too few fields, or a field that doesn't fit its column's type. Such
    records come with how many ``fields`` they have, the ``reason`` and the ``record`` as delivered; of
    their columns, those that could be read are there. Empty fields are NULL and no damage, nor are separators,
    quotes and line breaks inside quotes.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = (
        spark.read.schema(StructType([*schema, StructField("record", StringType())]))
        .options(header=True, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .options(mode="PERMISSIVE", columnNameOfCorruptRecord="record")
        .csv(path)
    )
    # Always true, but it needs every column: fields of columns that nobody reads would not be checked.
    rows = rows.where(F.pmod(F.xxhash64(*schema.fieldNames()), F.lit(1)) == 0)
    outside_quotes = F.regexp_replace("record", r'"(?:[^"]++|"")*+"', "")
    fields = (F.regexp_count(outside_quotes, F.lit(",")) + 1).cast("int")
    reason = F.when(F.col("fields") > len(schema), "too_many_fields").when(F.col("fields") < len(schema), "too_few_fields").otherwise("bad_value")
    damaged = rows.where(F.col("record").isNotNull()).withColumn("fields", fields).withColumn("reason", reason)
    return rows.where(F.col("record").isNull()).drop("record"), damaged


def read_config(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one of the small, fixed configuration tables."""
    return spark.read.parquet(feed_path(root, table))


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    merge_schema: bool = False,
) -> DataFrame:
    """Read the current state of a layer table.

    With ``schema`` an empty or not yet written table reads as no rows; with
    ``merge_schema`` columns added by later writes read NULL in older months.
    """
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", True)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)


def read_months(spark: SparkSession, path: str, months: Sequence[dt.date]) -> DataFrame | None:
    """The given months of a layer table with all their columns; None where none is stored.

    Only these months' files are listed and asked for their columns.
    """
    folders = [storage.partition_path(path, presets.SNAPSHOT_COL, m) for m in months]
    stored = [f for f in folders if storage.path_exists(spark, f)]
    try:
        return spark.read.options(mergeSchema=True, basePath=path).parquet(*stored) if stored else None
    except AnalysisException:
        # Cleared months hold no files to take a schema from.
        return None
