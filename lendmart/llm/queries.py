"""The text operators applied to the corpus tables of a folder.

Each query reads whole tables, runs one operator with its production
parameters and returns its full result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.llm import (
    bpe, decontamination, embedding_dedup, exact_dedup, lexical_search, lm_scoring, mixing, quality, simhash, toxicity, url_filter, warc,
    whitening,
)
from lendmart.llm.text import labelled_sample
from lendmart.sources import storage

#: Documents scoring lower are taken for junk.
QUALITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the corpus tables in the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts, and which one of each group stays."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"), digest_all=True)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_duplicates(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mixing.mix_sources(read_table(spark, root, "documents")).drop("copies")


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _judged(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    rest = [c for c in scores.columns if c not in ("doc_id", "score")]
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), *rest)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; every fifth id is held out from training."""
    docs, held_out = read_table(spark, root, "documents"), _fold(5) == 0
    labels = read_table(spark, root, "labels").where(~held_out)
    model = toxicity.train(labelled_sample(docs, labels, "toxic", toxicity.SAMPLE_ROWS))
    return _judged(toxicity.score(docs, model), held_out, 0.5)


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Model:
    """The quality classifier, trained on a bounded sample outside the held-out fold."""
    return quality.train(labelled_sample(docs, labels.where(_fold(4) != 2), "quality", quality.SAMPLE_ROWS))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a quarter of the ids is held out from training."""
    docs = read_table(spark, root, "documents")
    score = quality.scorer(quality_model(docs, read_table(spark, root, "labels")))
    return _judged(docs.select("doc_id", score("text").alias("score")), _fold(4) == 2, QUALITY_THRESHOLD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder and read the archives back."""
    path = storage.new_run_folder(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages"), path)
    page = lambda record_id: F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+)", 1).try_cast("long")
    return warc.read_pages(spark, path).select(
        page(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        page(F.col("refers_to")).alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by the model."""
    return url_filter.judge_urls(read_table(spark, root, "pages"), url_filter.train(url_filter.labelled_urls(spark)))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode the ids again, and digest both."""
    ranks = bpe.read_ranks()
    coded = bpe.decode(bpe.encode(read_table(spark, root, "documents"), ranks), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def target_gain(spark: SparkSession, root: str) -> DataFrame:
    """How much closer each document is to the trusted ones, labelled good and not toxic, than to the whole corpus."""
    docs = read_table(spark, root, "documents")
    trusted = read_table(spark, root, "labels").where("quality = 1 AND toxic = 0")
    return lm_scoring.score(docs, lm_scoring.count_models(docs, trusted))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and groups among all embeddings."""
    return embedding_dedup.embedding_duplicates(read_table(spark, root, "embeddings"))


def whitened_components(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's whitened components, with how well the components do.

    Entries are first rounded down to whole 64ths, as numbers above zero, so that the mean and each vector's
    ``deviation`` from it are exact (NULL where it doesn't fit 64 bits). Entries beyond 10^12 have no such
    number; their rows are left out, like those without a complete vector.
    """
    rows = whitening.complete(read_table(spark, root, "embeddings"), "embedding").where(F.forall("embedding", lambda c: F.abs(c) < 1e12))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = rows.select("vec_id", whole.alias("vector"))
    model = whitening.fit(vectors)
    if model is None:
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    whitened = whitening.whiten(vectors, model)
    count = len(model.variances)
    error = np.abs(whitening.covariance(whitened, "whitened", np.zeros(count), model.rows) - np.eye(count)).max(initial=0.0)
    off = F.zip_with("vector", F.array(*map(F.lit, model.sums)), lambda x, total: F.lit(model.rows) * x - total)
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    return whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.array(*map(F.lit, model.explained.tolist())), F.col("at") + 1).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    found = decontamination.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"] + 1)
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return lexical_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
