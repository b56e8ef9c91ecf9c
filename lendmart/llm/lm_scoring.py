"""Cross-entropy difference: how much better a target language model predicts a document than the corpus's own.

Two bigram models are counted over all documents, one over the target ones
and one over all. They share one vocabulary, one smoothing and, as the
background counts are scaled to the target's size, one amount of evidence. A
document's score is the mean over its words of the difference of both
models' log probabilities. A document that was counted is scored by what all
others say: its own words and pairs are taken out of both models first, or
the target's documents would vouch for themselves.

Every word and every pair has a count of its own, under a 64-bit hash, so the
counts grow with the corpus. They stay distributed: documents are dealt to
blocks and hashes to buckets, both of bounded size. A block states each of its
words and pairs once, however common it is, with its own counts, and gets the
whole corpus's counts of just these back from the buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.llm import hashing

#: Share of a word's probability that comes from the word before it.
PAIR_SHARE = 0.6
SMOOTHING = 0.5
#: Bytes of text per block; there are as many buckets as blocks.
BLOCK_BYTES = 1 << 23


@dataclass(frozen=True)
class Counts:
    """Counts of words and pairs by bucket, as each block of the counted texts states them."""

    texts: DataFrame
    targets: DataFrame
    parts: DataFrame
    buckets: int


def _mixed(values: np.ndarray) -> np.ndarray:
    """Scrambled hashes, so that sums of similar words' hashes don't coincide."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _packed(values: np.ndarray) -> bytes:
    """64-bit values as byte planes: high bytes are mostly zero and compress to nothing."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(planes: bytes, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(kind).ravel()


class _Block:
    """The words and pairs of a block's texts, and the distinct ones in ascending order; a bucket is a range of hashes."""

    def __init__(self, texts: pa.ChunkedArray, buckets: int):
        found = [[hashing.words(chars) for chars in hashing.blocks(text.as_py())] for text in texts]
        self.tokens = np.array([sum(map(len, parts)) for parts in found], np.int64)
        words = _mixed(np.concatenate([np.zeros(0, np.uint64), *(part for parts in found for part in parts)]))
        self.row = np.repeat(np.arange(len(found), dtype=np.int32), self.tokens)
        #: Places of the words that follow another one of their text.
        self.later = np.flatnonzero(self.row[1:] == self.row[:-1]) + 1
        pairs = _mixed(words[self.later - 1] * np.uint64(3) + words[self.later])
        # The lowest bit tells words from pairs.
        self.grams, self.place = np.unique(np.concatenate((words | np.uint64(1), pairs & ~np.uint64(1))), return_inverse=True)
        starts = np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)
        edges = [*np.searchsorted(self.grams, starts).tolist(), len(self.grams)]
        self.spans = [slice(*edges[b : b + 2]) for b in range(buckets)]

    def of_positions(self, per_text: np.ndarray) -> np.ndarray:
        """A value of each text for all places of its words, then of its pairs."""
        return per_text[np.concatenate((self.row, self.row[self.later]))]

    def own_counts(self) -> np.ndarray:
        """For each place of a word or pair, how often its own text holds it; one text at a time, to keep arrays small."""
        own, at = np.empty(len(self.place), np.int32), 0
        for length in (*self.tokens, *np.maximum(self.tokens - 1, 0)):
            _, place, counts = np.unique(self.place[at : at + length], return_inverse=True, return_counts=True)
            own[at : at + length] = counts[place]
            at += length
        return own

    def stated(self, number: int, counts: np.ndarray) -> pa.Table:
        """A row for every bucket, also for those the block has nothing for, as each adds to the totals."""
        grams = [_packed(np.diff(self.grams[s], prepend=np.uint64(0))) for s in self.spans]
        columns = range(len(grams)), [number] * len(grams), grams, [_packed(counts[:, s].ravel()) for s in self.spans]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary(), pa.binary()))], ["bucket", "block", "grams", "counts"])


_STATED = "bucket int, block int, grams binary, counts binary"


def _blocks(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """``block``, ``id`` and ``text`` of every row, and the number of blocks."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    # Rows without an id are never targets and are dealt by their text.
    hashed = F.when(F.col("id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("id"))
    return rows.select(_block_of(hashed, blocks), "id", "text"), blocks


def _block_of(hashed: Column, blocks: int) -> Column:
    return F.pmod(hashed, F.lit(blocks)).cast("int").alias("block")


def count_models(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Counts:
    """Word and pair counts of the target documents and of all documents."""
    texts, blocks = _blocks(docs, id_col, text_col)
    ids = target_ids.select(F.col(id_col).cast("long").alias("id")).where("id IS NOT NULL")
    targets = ids.select(_block_of(F.xxhash64("id"), blocks), "id")

    def counted(texts: pa.Table, targets: pa.Table) -> pa.Table:
        block = _Block(texts["text"], blocks)
        chosen = pc.is_in(texts["id"], value_set=targets["id"].combine_chunks(), skip_nulls=True).to_numpy()
        of_target = block.of_positions(chosen) if len(chosen) else np.zeros(0, bool)
        counts = np.stack([np.bincount(p, minlength=len(block.grams)) for p in (block.place[of_target], block.place)])
        return block.stated(texts["block"][0].as_py(), counts) if len(texts) else block.stated(-1, counts)

    parts = texts.groupBy("block").cogroup(targets.groupBy("block")).applyInArrow(counted, _STATED)
    return Counts(texts, ids, parts, blocks)


def _asked(buckets: int) -> Callable[[pa.Table], pa.Table]:
    """What a block of texts that were not counted states: its words and pairs, without counts."""

    def run(texts: pa.Table) -> pa.Table:
        block = _Block(texts["text"], buckets)
        return block.stated(texts["block"][0].as_py(), np.zeros((2, len(block.grams)), np.int64))

    return run


def _answered(parts: pa.Table) -> pa.Table:
    """A bucket's counts for each block, and its totals: words of the target, words of all, distinct words."""
    stated = [np.cumsum(_unpacked(g.as_py(), np.uint64), dtype=np.uint64) for g in parts["grams"]]
    counts = np.concatenate([_unpacked(c.as_py()).reshape(2, -1) for c in parts["counts"]], axis=1)
    grams, place = np.unique(np.concatenate(stated), return_inverse=True)
    sums = np.stack([np.bincount(place, c, minlength=len(grams)) for c in counts]).astype(np.int64)
    words = sums[:, (grams & np.uint64(1)) > 0]
    totals = [*words.sum(axis=1).tolist(), int(np.count_nonzero(words[1]))]
    ends = np.cumsum([len(s) for s in stated])
    rows = [(b, k, _packed(sums[:, place[end - len(s) : end]].ravel()), totals)
            for b, k, s, end in zip(parts["block"].to_pylist(), parts["bucket"].to_pylist(), stated, ends) if b >= 0]
    types = pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.int64())
    return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["block", "bucket", "counts", "totals"])


def _log_probabilities(pairs: np.ndarray, before: np.ndarray, words: np.ndarray, size: np.ndarray, vocabulary: int) -> np.ndarray:
    """Log probability of words given the word before them, from the counts of the pair and of both words."""
    alone = (words + SMOOTHING) / (size + SMOOTHING * vocabulary)
    return np.log(PAIR_SHARE * pairs / np.maximum(before, 1e-9) + (1 - PAIR_SHARE) * alone)


_ANSWERED = "block int, bucket int, counts binary, totals array<long>"
#: Stands in place of a bucket where a row holds the ids of a block's target documents.
_TARGETS = -1


def score(docs: DataFrame, counts: Counts, id_col: str = "doc_id", text_col: str = "text", counted: bool = True) -> DataFrame:
    """``id_col``, ``tokens`` (words) and ``score`` of every row: higher means closer to the target.

    ``docs`` are all or some of the documents that were counted; set ``counted`` to False for
    others, from which nothing is taken out of the models. Texts of fewer than two words, NULL
    included, score 0, and so do all when no document is a target. Ids are whole numbers; rows
    that repeat an id are scored one by one; other columns are ignored.
    """
    texts, blocks = _blocks(docs, id_col, text_col)
    buckets = counts.buckets

    def scored(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(texts["text"], buckets)
        scores = np.zeros(len(block.tokens))
        known, totals, targets = np.zeros((2, len(block.grams))), np.zeros(3, np.int64), []
        for bucket, found, numbers in zip(answers["bucket"].to_pylist(), answers["counts"], answers["totals"]):
            if bucket == _TARGETS:
                targets = numbers.values
            else:
                known[:, block.spans[bucket]] = _unpacked(found.as_py()).reshape(2, -1)
                totals += numbers.values.to_numpy()
        if len(scores) and totals[0]:
            seen, sizes = known[:, block.place], np.repeat(totals[:2, None], len(scores), axis=1)
            if counted:
                chosen = pc.is_in(texts["id"], value_set=pa.array(targets, pa.int64()), skip_nulls=True).to_numpy()
                own = block.own_counts()
                seen[1] -= own
                own *= block.of_positions(chosen)
                seen[0] -= own
                sizes -= block.tokens * chosen, block.tokens
            seen[1] *= block.of_positions(sizes[0] / np.maximum(sizes[1], 1))
            words, pairs = np.split(seen, [len(block.row)], axis=1)
            size = sizes[0][block.row[block.later]]
            closer, usual = (_log_probabilities(p, w[block.later - 1], w[block.later], size, totals[2]) for p, w in zip(pairs, words))
            scores = np.bincount(block.row[block.later], closer - usual, minlength=len(scores)) / np.maximum(block.tokens - 1, 1)
        return pa.table([texts["id"], pa.array(block.tokens), pa.array(scores)], [id_col, "tokens", "score"])

    parts = counts.parts
    if not texts.sameSemantics(counts.texts):
        # Block -1 gets no answer: the counted texts are others than those to score.
        parts = parts.withColumn("block", F.lit(-1)).unionByName(texts.groupBy("block").applyInArrow(_asked(buckets), _STATED))
    answers = parts.groupBy("bucket").applyInArrow(_answered, _ANSWERED)
    if counted:
        targets = counts.targets.groupBy(_block_of(F.xxhash64("id"), blocks)).agg(F.collect_set("id").alias("totals"))
        answers = answers.unionByName(targets.withColumns({"bucket": F.lit(_TARGETS), "counts": F.lit(None).cast("binary")}))
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(scored, f"`{id_col}` long, tokens long, score double")
