"""Ranked lexical search with bit-sliced Bloom signatures.

Documents are scored for each query by rare shared terms, damped by how often a term
occurs and how long the document is. Every block of documents gets a signature: a
table of hashed positions by documents that counts occurrences, sliced into one
bitmap per position and level (at least 1, 2, 4 or 16 occurrences). Hashes may
collide, so the slices of a term can overestimate how often a document holds it,
never underestimate it. Sums of slices, weighted by term, therefore bound each
document's score from above, and only documents whose bound reaches the
lowest of the best scores so far are scored exactly.

The queries are a stated set: they go to every task, in parts of bounded size.
"""

from __future__ import annotations

import math
from bisect import insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lendmart.llm.text import ascii_lower, in_parts

TOP = 10
#: Terms of the queries that one pass over the documents looks for.
PART_TERMS = 1 << 14
#: What is left between terms once A-Z are lower-cased.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LEVELS = (1, 2, 4, 16)
HASHES = 3
#: Signature positions per word of a document, and the most that a document gets (more only collide more often).
BITS_PER_WORD, MAX_BITS = 16, 1 << 22
#: Positions times documents of one signature.
CELLS = 1 << 22
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
#: The saturation of repeated terms: a term counts SCALE * tf / (1000 * tf + 8 * m).
SCALE = 1_000_000_000


def terms(text: Column) -> Column:
    """Hashes of a text's terms in order, repeats included; none for NULL."""
    found = F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS)
    return F.array_remove(F.transform(found, lambda term: F.xxhash64(term)), F.xxhash64(F.lit("")))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and how many each row has."""
    return column.flatten().to_numpy(), np.diff(column.offsets.to_numpy()).astype(np.int64)


def _places(values: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are in the sorted ``vocabulary``, and where those stand in it."""
    at = np.minimum(np.searchsorted(vocabulary, values), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[at] == values)
    return known, at[known]


def _count_documents(vocabulary: np.ndarray):
    """Documents per term, then documents with any term, then terms; by place, per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            flat, lengths = _flat(batch["terms"])
            known, at = _places(flat, vocabulary)
            seen = np.unique(np.repeat(np.arange(len(lengths)), lengths)[known] * len(vocabulary) + at)
            counts += np.bincount(seen % len(vocabulary), minlength=len(counts))
            counts[-2:] += np.count_nonzero(lengths), len(flat)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["place", "n"])

    return run


def _gain(tf: np.ndarray, damping: np.ndarray) -> np.ndarray:
    return SCALE * tf // (1000 * tf + 8 * damping)


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """``HASHES`` signature positions for each term."""
    mixed = hashes.view(np.uint64)[None, :] * _MIX[:HASHES, None]
    return ((mixed >> np.uint64(32)) % np.uint64(bits)).astype(np.int64)


def _bounds(flat: np.ndarray, lengths: np.ndarray, damping: np.ndarray, bits: int, vocabulary: np.ndarray, queries: list) -> np.ndarray:
    """Upper bounds of the scores of a block of documents, one row per query."""
    docs = np.repeat(np.arange(len(lengths)), lengths)
    cells = (_positions(flat, bits) * len(lengths) + docs).ravel()
    counts = np.bincount(cells, minlength=bits * len(lengths)).reshape(bits, -1)
    rows = _positions(vocabulary, bits)
    bounds = np.zeros((len(queries), len(lengths)))
    below = np.zeros(len(lengths), np.int64)
    for level, following in zip(LEVELS, [*LEVELS[1:], None]):
        slices = np.packbits(counts >= level, axis=1)
        present = np.unpackbits(np.bitwise_and.reduce(slices[rows], axis=0), axis=1, count=len(lengths))
        # A term that reaches this level but not the next occurs less often than the next asks for.
        most = _gain(lengths if following is None else np.minimum(lengths, following - 1), damping)
        for query, (places, weights) in enumerate(queries):
            bounds[query] += (weights @ present[places]) * (most - below)
        below = most
    return bounds


def _rank_documents(vocabulary: np.ndarray, queries: list, documents: int, words: int, top: int):
    """The best documents of each query among those of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries]

        def score_block(ids: pa.Array, flat: np.ndarray, lengths: np.ndarray, bits: int) -> None:
            damping = 10 + 90 * lengths * documents // words
            bounds = _bounds(flat, lengths, damping, bits, vocabulary, queries)
            starts, exact = np.cumsum(lengths) - lengths, {}
            for query, (places, weights) in enumerate(queries):
                found = best[query]
                least = lambda: -found[-1][0] if len(found) == top else 1
                candidates = np.flatnonzero(bounds[query] >= least())
                for doc in candidates[np.argsort(-bounds[query][candidates], kind="stable")].tolist():
                    if bounds[query][doc] < least():
                        break  # so do all that follow
                    if doc not in exact:
                        _, at = _places(flat[starts[doc] : starts[doc] + lengths[doc]], vocabulary)
                        exact[doc] = np.bincount(at, minlength=len(vocabulary)).astype(np.int32)
                    score = int(weights.astype(np.int64) @ _gain(exact[doc][places].astype(np.int64), damping[doc]))
                    if score >= least():
                        id_ = ids[doc].as_py()
                        insort(found, (-score, id_ is None, id_ or 0))
                        del found[top:]

        for batch in batches:
            flat, lengths = _flat(batch["terms"])
            starts = np.cumsum(lengths) - lengths
            # Documents of like length share a signature, so short ones aren't padded and long ones not crowded.
            classes = np.ceil(np.log2(np.maximum(lengths, 16))).astype(int)
            for size in np.unique(classes):
                rows = np.flatnonzero((classes == size) & (lengths > 0))
                bits = min(MAX_BITS, BITS_PER_WORD << int(size))
                for i in range(0, len(rows), max(1, CELLS // bits)):
                    some = rows[i : i + max(1, CELLS // bits)]
                    block = np.concatenate([flat[starts[r] : starts[r] + lengths[r]] for r in some])
                    score_block(batch["id"].take(pa.array(some)), block, lengths[some], bits)
        rows = [(query, None if none else id_, -score) for query, found in enumerate(best) for score, none, id_ in found]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "id", "score"])

    return run


def search(
    docs: DataFrame,
    queries: DataFrame,
    top: int = TOP,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_col: str = "item_id",
    part_terms: int = PART_TERMS,
) -> DataFrame:
    """The ``top`` documents of each query that share a term with it: ``query_col``, ``rank`` (from 1), ``id_col``, ``score``.

    Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased. A score adds up, over the query's
    distinct terms, the term's weight (``1000 * ln((2 N + 2) / (2 df + 1))``, rounded down) times its damped
    occurrences. Equal scores rank by ascending id, missing ids last. Ids are whole numbers; each row of ``queries`` is
    a query and each row of ``docs`` a document of its own, also where they repeat an id. Missing
    texts have no terms, and a query without terms finds nothing. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), terms(F.col(text_col)).alias("terms"))
    asked = queries.select(F.col(query_col).cast("long"), F.array_distinct(terms(F.col(text_col)))).toLocalIterator()
    result = None
    for part in in_parts(asked, lambda row: len(row[1]), part_terms):
        found = _search_part(texts, [(id_, np.array(hashes, np.int64)) for id_, hashes in part], top)
        result = found if result is None else result.unionByName(found)
    return result.select(F.col("item").alias(query_col), "rank", F.col("id").alias(id_col), "score")


def _search_part(texts: DataFrame, asked: list[tuple[int | None, np.ndarray]], top: int) -> DataFrame:
    vocabulary = np.unique(np.concatenate([np.zeros(1, np.int64), *(hashes for _, hashes in asked)]))
    counted = texts.select("terms").mapInArrow(_count_documents(vocabulary), "place long, n long")
    counts = np.zeros(len(vocabulary) + 2, np.int64)
    for place, n in counted.groupBy("place").agg(F.sum("n")).collect():  # one row per term of the queries
        counts[place] = n
    documents, words = (int(n) for n in counts[-2:])
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in counts[:-2]], np.float64)
    places = [np.searchsorted(vocabulary, hashes) for _, hashes in asked]
    ranker = _rank_documents(vocabulary, [(at, weights[at]) for at in places], documents, max(words, 1), top)
    best = texts.mapInArrow(ranker, "query long, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = texts.sparkSession.createDataFrame([(i, id_) for i, (id_, _) in enumerate(asked)], "query long, item long")
    return ranked.join(F.broadcast(names), "query")  # as many rows as a part has queries
