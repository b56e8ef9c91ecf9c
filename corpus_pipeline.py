"""From raw documents to token ids, stage by stage.

Each stage takes the documents its predecessor kept and decides about all of
them: junk goes, then exact and near duplicates but one, then the sources
are mixed to their target weights, and what is left is encoded. Stages are
written to the session's shared folder in between, so a lost executor or a
stopped run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.llm import bpe, exact_dedup, mixing, quality, queries, simhash
from lendmart.llm.text import without
from lendmart.sources import storage


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk; each row is judged by its text alone, whatever its id."""
    model = queries.quality_model(docs, queries.read_table(spark, sf_dir, "labels"))
    return docs.where(quality.scorer(model)("text") >= queries.QUALITY_THRESHOLD)


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents read from files, with ``_row``: a key from each row's place there, the same whenever it is read."""
    return docs.withColumn("_row", F.xxhash64("_metadata.file_path", "_metadata.row_index"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group with equal texts: that with the largest id."""
    rows = _keyed(docs)
    judged = exact_dedup.exact_duplicates(rows.select(F.struct("doc_id", "_row").alias("key"), "text"), id_col="key")
    return without(rows, judged.where("NOT kept").select("key._row"), "_row").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group linked by SimHash fingerprints: that with the smallest id."""
    rows = _keyed(docs)
    groups = simhash.simhash_duplicates(rows.select("_row", "text"), id_col="_row").select("_row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("first")
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for: not at all, once or twice.

    Rows count one by one, also where they repeat an id or have none.
    """
    rows = _keyed(docs)
    sized = rows.select("_row", "text", "source", F.xxhash64("doc_id", "text").alias("draw"))
    copies = mixing.mix_sources(sized, id_col="_row", draw_col="draw").where("copies > 0")
    taken = rows.join(copies.select("_row", F.col("copies").alias("_copies")), "_row")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every row that the mix takes, one row per time it is taken; missing and repeated ids stay as they are."""
    return bpe.encode(docs, bpe.read_ranks())


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the last one's result, read back."""
    docs, folder = queries.read_table(spark, sf_dir, "documents"), storage.new_run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
