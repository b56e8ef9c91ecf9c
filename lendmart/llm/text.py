"""Column expressions and small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A word: a run of characters other than space, tab, line breaks, vertical tab and form feed.
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; all other characters stay as they are."""
    return F.translate(text, UPPER, LOWER)


def without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not among ``dropped``; rows without an id stay."""
    return docs.join(dropped.select(id_col), id_col, "left_anti").select(*docs.columns)


def join_with_nulls(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` in which NULL equals NULL; the keys appear once."""
    renamed = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(renamed, same, how).drop(*(f"_{k}" for k in keys))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, rows: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``text, label`` of at most ``rows`` labelled documents, picked by a hash of their ids.

    Rows without a label are left out; a missing text is empty. The picked ids are
    bounded by ``rows``, so they are broadcast and texts are read where they lie.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label")
    )
    picked = known.orderBy(F.xxhash64("_id"), "_id", "label").limit(rows)
    return docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(
        F.broadcast(picked), "_id"
    ).select("text", "label")


def in_parts(items: Iterable, size: Callable[[Any], int], limit: int) -> Iterator[list]:
    """Consecutive items in lists whose sizes add up to ``limit`` at most, or of one larger item; one empty list if there are none."""
    part, total = [], 0
    for item in items:
        if part and total + size(item) > limit:
            yield part
            part, total = [], 0
        part.append(item)
        total += size(item)
    yield part
