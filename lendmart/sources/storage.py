"""Sinks for partitioned layer tables and the shared work folder.

Layer tables are Parquet directories partitioned by the snapshot column.
Spark's commit protocol stages every write and moves finished files into the
table at the end. Replacing a month removes its old files just before, so a job
stopped in that moment must be run again from its source:

* ``replace_months`` replaces exactly the months it is given (dynamic
  partition overwrite) and clears given months that received no rows;
* ``write_batch`` writes a batch into partitions of its own, which only the same
  batch replaces: stopping and repeating it loses no other batch's rows;
* ``rewrite_months`` replaces months by rows taken from the table itself, by way of a stored copy whose files are moved;
* ``append_rows`` appends, as a raw full load does;
* ``overwrite_table`` replaces the whole table, data and schema.

Which months a write touched is observed during the write itself; their rows are then
counted from the files' footers, so auditing reads no data.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from lendmart import presets

_WORK_SUBDIR = "lendmart-work"
#: Names the rows of a table's months while these are rewritten; readers skip it.
_REWRITE = "_rewrite"
#: Partition column of tables written batch by batch.
BATCH_COL = "batch"
_MONTHS_A_MASK = 60
#: Codec of the tables' files; smaller than Spark's default.
COMPRESSION = "zstd"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a
    laptop), a fresh temporary folder is created and registered as the
    checkpoint folder. On a cluster the setting is required.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        current = sc.getCheckpointDir()
        if current:
            # Spark checkpoints into a per-application subfolder of the folder it was given.
            folder = current.rsplit("/", 1)[0]
    if not folder:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="lendmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run's tables under the shared folder."""
    return f"{shared_folder(spark)}/{_WORK_SUBDIR}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def partition_path(path: str, date_col: str, value: dt.date) -> str:
    return f"{path.rstrip('/')}/{date_col}={value.isoformat()}"


def months_seen(date_col: str, months: Sequence[dt.date]) -> list[Column]:
    """Aggregates that tell which of ``months`` have rows: one bit per month, in numbers of up to 60.

    Observed aggregates are worked out row by row, so a count for every month would take longer than the write.
    """
    masks = []
    for at in range(0, len(months), _MONTHS_A_MASK):
        place = F.array_position(F.array(*map(F.lit, months[at : at + _MONTHS_A_MASK])), F.col(date_col))
        masks.append(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))).alias(f"months from {at}"))
    return masks


def observed(obs: Observation) -> dict[str, int]:
    """The metrics of a finished write; none when it had no rows.

    Spark drops an observation with the plan it stands in when that turns
    out empty at run time, and then fails an assertion on the missing metrics.
    """
    try:
        return obs.get
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "AssertionError":
            raise
        return {}


def observed_months(obs: Observation, months: Sequence[dt.date]) -> list[dt.date]:
    """The months that :func:`months_seen` found rows of."""
    got = observed(obs)
    masks = [int(got.get(f"months from {at}") or 0) for at in range(0, len(months), _MONTHS_A_MASK)]
    # Positions in an array begin at 1.
    return [m for i, m in enumerate(months) if masks[i // _MONTHS_A_MASK] >> (i % _MONTHS_A_MASK + 1) & 1]


def stored_counts(spark: SparkSession, path: str, months: Sequence[dt.date], date_col: str = presets.SNAPSHOT_COL) -> dict[dt.date, int]:
    """The rows that a table holds of each of ``months``, all of which must be stored."""
    if not months:
        return {}
    folders = [partition_path(path, date_col, m) for m in months]
    rows = spark.read.schema(StructType([StructField(date_col, DateType())])).option("basePath", path).parquet(*folders)
    return {month: int(n) for month, n in rows.groupBy(date_col).count().collect()}  # one row per month


def replace_months(
    df: DataFrame,
    path: str,
    months: Sequence[dt.date],
    date_col: str = presets.SNAPSHOT_COL,
) -> dict[dt.date, int]:
    """Replace the given months of a partitioned table with ``df``'s rows.

    ``df`` must only hold rows of those months. Months of the table outside
    ``months`` are left as they are; a given month that receives no rows is
    cleared. Returns the rows written per month. Safe to re-run.
    """
    spark = df.sparkSession
    months = list(months)
    obs = Observation(f"months_{uuid.uuid4().hex[:8]}")
    # Every task writes the months that it holds: gathering them first would shuffle the whole table once more.
    counted = df.observe(obs, F.count(F.lit(1)).alias("_all"), *months_seen(date_col, months))
    (
        counted.write.mode("overwrite")
        .option("compression", COMPRESSION)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )
    counts = dict.fromkeys(months, 0) | stored_counts(spark, path, observed_months(obs, months), date_col)
    empty_schema = df.drop(date_col).schema
    for month, n in counts.items():
        target = partition_path(path, date_col, month)
        if n == 0 and path_exists(spark, target):
            # Overwriting a month's own folder with no rows clears that month only.
            spark.createDataFrame([], empty_schema).write.mode("overwrite").parquet(target)
    return counts


def stored_copy(rows: DataFrame, date_col: str = presets.SNAPSHOT_COL) -> str:
    """Write ``rows`` to a folder of their own, partitioned by date, and return it."""
    folder = new_run_folder(rows.sparkSession, "copy")
    rows.write.option("compression", COMPRESSION).partitionBy(date_col).parquet(folder)
    return folder


def drop_copy(spark: SparkSession, folder: str) -> None:
    """Remove a folder of :func:`stored_copy` or :func:`new_run_folder` that this run has made."""
    fs, p = _fs(spark, folder)
    fs.delete(p, True)


def rewrite_months(rows: DataFrame, path: str, months: Sequence[dt.date], date_col: str = presets.SNAPSHOT_COL) -> None:
    """Replace months of a table by ``rows`` that were computed from the table itself.

    The rows are written to a copy, which is recorded beside the table's data and whose files then take the place
    of the old ones. A stop in between loses nothing: :func:`finish_rewrite` completes it.
    """
    spark, folder = rows.sparkSession, stored_copy(rows, date_col)
    record = {"copy": folder, "months": [str(m) for m in months], "schema": rows.schema.json()}
    write_marker(spark, f"{path}/{_REWRITE}", record)
    finish_rewrite(spark, path, date_col)
    drop_copy(spark, folder)


def finish_rewrite(spark: SparkSession, path: str, date_col: str = presets.SNAPSHOT_COL) -> None:
    """Complete a rewrite of months that was stopped after its rows had been copied; else do nothing."""
    record = read_marker(spark, f"{path}/{_REWRITE}")
    if not record:
        return
    months = [dt.date.fromisoformat(m) for m in record["months"]]
    if "written" not in record:
        # Spark removes a month's old files as it writes new ones. The smallest file of each month is written so, the others are moved.
        schema, folders = StructType.fromJson(json.loads(record["schema"])), [partition_path(record["copy"], date_col, m) for m in months]
        first = [min(files, key=files.get) for files in (data_files(spark, f) for f in folders) if files]
        rows = spark.read.schema(schema).option("basePath", record["copy"]).parquet(*first) if first else spark.createDataFrame([], schema)
        replace_months(rows, path, months, date_col)
        # From here on the months hold moved files and must not be replaced again.
        record["written"] = first
        write_marker(spark, f"{path}/{_REWRITE}", record)
    for month in months:
        move_files(spark, partition_path(record["copy"], date_col, month), partition_path(path, date_col, month), record["written"])
    write_marker(spark, f"{path}/{_REWRITE}", {})


def data_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """The data files of a folder and their sizes; none if there is no such folder."""
    fs, p = _fs(spark, folder)
    return {f.getPath().toString(): f.getLen() for f in fs.listStatus(p)} if fs.exists(p) else {}


def move_files(spark: SparkSession, source: str, target: str, but: Sequence[str] = ()) -> None:
    """Move the data files of a folder, except some, into an existing folder of the same file system."""
    fs, new = _fs(spark, target)
    for file in data_files(spark, source):
        if file not in but and not fs.rename(_fs(spark, file)[1], new):
            raise OSError(f"{file} can't be moved to {target}")


def write_batch(
    df: DataFrame, path: str, batch: int, months: Sequence[dt.date], date_col: str = presets.SNAPSHOT_COL
) -> list[dt.date]:
    """Write a batch's rows, all dated in ``months``, under its number; returns the months that got rows.

    Writing the batch again replaces its own rows. Rows of other batches are
    neither read nor rewritten; readers choose among the versions of a key.
    """
    obs = Observation(f"batch_{uuid.uuid4().hex[:8]}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("_all"), *months_seen(date_col, months))
    (
        counted.withColumn(BATCH_COL, F.lit(batch))
        .write.mode("overwrite")
        .option("compression", COMPRESSION)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col, BATCH_COL)
        .parquet(path)
    )
    return observed_months(obs, months)


def append_rows(df: DataFrame, path: str, date_col: str = presets.SNAPSHOT_COL) -> int:
    """Append ``df`` to a partitioned table; returns the rows appended."""
    obs = Observation(f"append_{uuid.uuid4().hex[:8]}")
    df.hint("rebalance", date_col).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").partitionBy(date_col).parquet(path)
    return int(observed(obs).get("rows", 0) or 0)


def overwrite_table(df: DataFrame, path: str, date_col: str = presets.SNAPSHOT_COL) -> int:
    """Replace a whole partitioned table, data and schema; returns the rows written."""
    obs = Observation(f"overwrite_{uuid.uuid4().hex[:8]}")
    (
        df.hint("rebalance", date_col)
        .observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(date_col)
        .parquet(path)
    )
    return int(observed(obs).get("rows", 0) or 0)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by a reliable checkpoint in the shared folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def write_marker(spark: SparkSession, path: str, payload: dict) -> None:
    """Record a step's state as one small JSON file, replacing any earlier state."""
    text = json.dumps(payload, sort_keys=True, default=str)
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """The payload of a step's marker, or None when the step never started."""
    fs, p = _fs(spark, path)
    if not fs.exists(p) or not fs.isFile(p):
        return None
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        line = reader.readLine()
    finally:
        reader.close()
    return json.loads(line) if line else None
