"""Byte-level BPE encoding and decoding of whole documents.

Documents are split into pre-tokens, whose positions are exploded by word:
the words of a block of documents are dealt to slots by their hash, each with
the positions where it stands. A shuffle by slot brings a word's
occurrences from all blocks together, so each distinct word is encoded
once; a second shuffle joins the ids back to their block, where the positions
put them in order. Words and positions travel packed by block and slot,
which keeps a shuffle smaller than the texts, and a very common word adds
one entry per block, not one row per occurrence.

Decoding joins ids with the table of token bytes, which the vocabulary bounds.
"""

from __future__ import annotations

import base64
import os
import pickle
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits a text into pre-tokens, each encoded separately; every character belongs to one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text per block; a longer document is a block of its own.
BLOCK_CHARS = 14_000_000
#: Distinct words whose ids a task remembers while it encodes.
REMEMBERED = 500_000


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file; by default the 50k vocabulary in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(*parts) -> bytes:
    return zlib.compress(pickle.dumps(parts, protocol=5), 1)


def _unpack(data: bytes) -> tuple:
    return pickle.loads(zlib.decompress(data))


def _joined(words: list[str]) -> tuple[str, np.ndarray]:
    return "".join(words), _small(np.fromiter(map(len, words), np.int64, len(words)))


def _small(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i] .. starts[i] + lengths[i]`` of all i, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def _planes(gaps: np.ndarray) -> list[np.ndarray]:
    """Whole numbers under 2**32 by byte, each higher byte only where one is left: this packs best."""
    planes = []
    while len(gaps):
        more = gaps > 255
        planes += [(gaps & 255).astype(np.uint8), np.packbits(more)]
        gaps = gaps[more] >> 8
    return planes


def _from_planes(planes: list[np.ndarray]) -> np.ndarray:
    gaps = np.zeros(0, np.int64)
    for low, more in zip(planes[-2::-2], planes[::-2]):
        higher, gaps = gaps, low.astype(np.int64)
        gaps[np.unpackbits(more, count=len(low)).astype(bool)] += higher << 8
    return gaps


def _explode(ids: list[int], pieces: list[list[str]], slots: int) -> Iterator[tuple[int, bytes]]:
    """A block's words by slot, each with its positions; slot -1 holds the documents and their lengths."""
    yield -1, _pack(ids, np.array([len(p) for p in pieces]))
    words = sorted(set(chain.from_iterable(pieces)))
    code_of = {word: code for code, word in enumerate(words)}
    codes = np.fromiter(map(code_of.__getitem__, chain.from_iterable(pieces)), np.int32)
    counts = np.bincount(codes, minlength=len(words))
    places = np.argsort(codes, kind="stable")  # positions, word by word
    starts = np.cumsum(counts) - counts
    gaps = np.diff(places, prepend=0)
    gaps[starts] = places[starts]  # each word's first position counts from the block's start
    slot_of = np.fromiter((zlib.crc32(w.encode()) % slots for w in words), np.int32, len(words))
    by_slot = np.lexsort((-counts, slot_of))
    for chosen in np.split(by_slot, np.flatnonzero(np.diff(slot_of[by_slot])) + 1):
        if len(chosen):
            taken = gaps[_ranges(starts[chosen], counts[chosen])]
            yield int(slot_of[chosen[0]]), _pack(*_joined([words[i] for i in chosen]), _small(counts[chosen]), _planes(taken))


def _explode_documents(slots: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(PATTERN).findall
        block = TaskContext.get().partitionId() << 32
        ids, pieces, chars = [], [], 0

        def packed() -> pa.RecordBatch:
            slot, data = zip(*_explode(ids, pieces, slots))
            return pa.RecordBatch.from_arrays(
                [pa.array([block] * len(slot), pa.int64()), pa.array(slot, pa.int32()), pa.array(data, pa.binary())], ["block", "slot", "data"]
            )

        for batch in batches:
            for id_, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                if ids and chars + len(text) > BLOCK_CHARS:
                    yield packed()
                    block, ids, pieces, chars = block + 1, [], [], 0
                ids.append(id_.as_py())
                pieces.append(split(text))
                chars += len(text)
        if ids:
            yield packed()

    return run


def _encode_words(ranks: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        known: dict[str, list[int]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                block, slot, data = (batch.column(i)[row].as_py() for i in range(3))
                if slot >= 0:
                    joined, lengths, *places = _unpack(data)
                    ends = np.cumsum(lengths, dtype=np.int64).tolist()
                    words = [joined[a:b] for a, b in zip([0, *ends], ends)]
                    for word in words:
                        if word not in known:
                            known[word] = encoder.encode_ordinary(word)
                    found = [known[w] for w in words]
                    flat = np.fromiter(chain.from_iterable(found), np.int64)
                    data = _pack(_small(flat), _small(np.array([len(f) for f in found])), *places)
                    if len(known) > REMEMBERED:
                        known.clear()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block], pa.int64()), pa.array([slot], pa.int32()), pa.array([data], pa.binary())], ["block", "slot", "data"]
                )

    return run


def _reassemble(table: pa.Table) -> pa.Table:
    """Put a block's ids in order: one row per document."""
    rows = dict(zip(table["slot"].to_pylist(), table["data"].to_pylist()))
    ids, pieces = _unpack(rows.pop(-1))
    word_at = np.zeros(int(pieces.sum()), np.int32)
    flats, lengths, words = [], [], 0
    for slot in sorted(rows):
        flat, length, counts, planes = _unpack(rows[slot])
        places, ends = np.cumsum(_from_planes(planes)), np.cumsum(counts, dtype=np.int64)
        before = np.concatenate(([0], places[ends[:-1] - 1]))
        word_at[places - np.repeat(before, counts)] = np.repeat(np.arange(words, words + len(counts)), counts)
        flats.append(flat.astype(np.int32))
        lengths.append(length.astype(np.int64))
        words += len(counts)
    if words:
        flat, length = np.concatenate(flats), np.concatenate(lengths)
        tokens = flat[_ranges((np.cumsum(length) - length)[word_at], length[word_at])]
        upto = np.concatenate(([0], np.cumsum(length[word_at])))
    else:
        tokens, upto = np.zeros(0, np.int32), np.zeros(1, np.int64)
    offsets = upto[np.concatenate(([0], np.cumsum(pieces)))].astype(np.int32)
    return pa.table({"id": pa.array(ids, pa.int64()), "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens))})


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids`` (array of token ids of the whole text) of every row, without special tokens.

    A NULL or empty text has no tokens. Ids of documents are whole numbers or NULL; rows that repeat
    one are encoded each. Other columns are ignored.
    """
    slots = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = "block long, slot int, data binary"
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = texts.mapInArrow(_explode_documents(slots), packed)
    encoded = words.repartition("slot").mapInArrow(_encode_words(ranks), packed)
    return encoded.groupBy("block").applyInArrow(_reassemble, "id long, ids array<int>").withColumnRenamed("id", id_col)


class TokenBytes:
    """The table of token bytes, joined with arrays of ids."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        parts = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.lengths = np.array([len(p) for p in parts])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(parts), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        return self.data[_ranges(self.starts[ids], self.lengths[ids])].tobytes()


def decode(encoded: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id") -> DataFrame:
    """``encoded`` (``id_col``, ``ids``) with the text's ``bytes``; no ids give no bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = TokenBytes(ranks)
        for batch in batches:
            data = [table.decode(np.asarray(ids.values)) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], [id_col, "ids", "bytes"])

    rows = encoded.select(id_col, F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    return rows.mapInArrow(run, f"`{id_col}` long, ids array<int>, bytes binary")
