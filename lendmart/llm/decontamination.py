"""Benchmark passages in documents, found by one Aho-Corasick automaton.

Questions and answers are normalised to lower-case words, and every run of ``window`` of
them becomes a pattern of the automaton. It reads each document's words once,
reports all windows at once and so also those that overlap, and word
positions lead back to the characters of the original text. The automaton
is sent to every task, so its size is bounded: a larger benchmark is
searched for in several parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.llm.text import in_parts
from lendmart.sources import storage

WINDOW = 10
#: Bytes of benchmark text per automaton (about ten states a word).
PART_BYTES = 1 << 20

#: Lower-cases A-Z and blanks every other ASCII byte that isn't a letter or digit.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_ITEMS, _SPANS = "array<string>", "array<struct<first: long, last: long, start: long, end: long>>"
_SPAN = pa.struct([(name, pa.int64()) for name in ("first", "last", "start", "end")])


def words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters of a UTF-8 text, A-Z lower-cased."""
    return text.translate(_FOLD).split()


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str, bytes], ...], window: int) -> tuple[dict[bytes, int], ahocorasick.Automaton]:
    """Numbers of the items' words, and the automaton that finds their windows in a sequence of numbers."""
    numbers: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[str]] = {}
    for name, text in items:
        found = tuple(numbers.setdefault(w, len(numbers) + 1) for w in words(text))
        for i in range(max(1, len(found) - window + 1) if found else 0):
            owners.setdefault(found[i : i + window], set()).add(name)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for pattern, names in owners.items():
        automaton.add_word(pattern, (len(pattern), names))
    automaton.make_automaton()
    return numbers, automaton


def _spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words, with the characters of ``text`` that they cover."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0]))))
    data = np.frombuffer(text, np.uint8)
    inside = np.frombuffer(text.translate(_FOLD), np.uint8) != 32
    borders = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
    chars = np.concatenate(([0], np.cumsum(data & 0xC0 != 0x80)))  # characters before each byte
    first, last = edges[::2], edges[1::2] - 1
    columns = first, last, chars[borders[2 * first]], chars[borders[2 * last + 1]]
    return [dict(zip(("first", "last", "start", "end"), map(int, span))) for span in zip(*columns)]


def _scan(items: tuple[tuple[str, bytes], ...], window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, automaton = _automaton(items, window)
        for batch in batches:
            texts, names, spans, sizes = batch["text"].to_pylist(), batch["items"].to_pylist(), batch["spans"].to_pylist(), []
            for row, text in enumerate(texts):
                found = words(text)
                sizes.append(len(found))
                if not numbers or not found:
                    continue
                matches = list(automaton.iter(tuple([numbers.get(w, 0) for w in found])))
                if not matches:
                    continue
                names[row] = sorted(set(names[row]).union(*{id(owners): owners for _, (_, owners) in matches}.values()))
                change = np.zeros(len(found) + 1, np.int64)
                ends = np.array([end + 1 for end, _ in matches])
                np.add.at(change, ends - [size for _, (size, _) in matches], 1)
                np.add.at(change, ends, -1)
                for span in spans[row]:
                    change[span["first"]] += 1
                    change[span["last"] + 1] -= 1
                spans[row] = _spans(text, (np.cumsum(change[:-1]) > 0).astype(np.int8))
            columns = [batch["id"], batch["text"], pa.array(sizes, pa.int64()), pa.array(names, pa.list_(pa.string())), pa.array(spans, pa.list_(_SPAN))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text", "n_words", "items", "spans"])

    return run


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Where each document repeats ``window`` consecutive words of a benchmark item.

    Returns one row per row of ``docs``: ``id_col``, ``n_words``, ``items`` (ids of the items found, as
    sorted text) and ``spans``: runs of repeated words by their first and last word, counted from 0, and the
    characters from ``start`` up to ``end`` that they cover in the original text. An item of fewer words is
    searched for as a whole; one without words is never found. Items that share an id count as one, and a missing
    id is the empty text. Missing texts have no words. Both tables may hold repeated rows and other columns, which are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
        F.array().cast(_ITEMS).alias("items"),
        F.array().cast(_SPANS).alias("spans"),
    )
    items = benchmark.select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")), F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    )
    parts = in_parts(((name, bytes(text)) for name, text in items.toLocalIterator()), lambda item: len(item[1]), part_bytes)
    for number, part in enumerate(parts):
        before = storage.checkpointed(found) if number else found
        found = before.mapInArrow(_scan(tuple(part), window), f"id {kind}, text binary, n_words long, items {_ITEMS}, spans {_SPANS}")
    return found.select(F.col("id").alias(id_col), "n_words", "items", "spans")
