"""Mixing sources to target weights by subset-sum budget fitting.

Every source gets a budget of words from its weight. Whole passes over the
source cover as much of the budget as they can; for the rest, documents are
counted by their exact length, and how many of each length to take is
fitted to the remaining budget by bounded-knapsack dynamic programming; of a
large budget, equal parts of all lengths cover all but the last few longest texts' worth. The documents of each length are
drawn by a seeded hash. Only per-length counts are gathered per source,
never documents.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lendmart.llm.text import WORD, join_with_nulls
from lendmart.sources import storage

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_PASSES = 2
SEED = 7
#: The dynamic programme covers so many words of budget, and more where texts are longer: LONGEST times the longest.
KNAPSACK_WORDS, LONGEST = 1 << 16, 4
#: Documents of one length are dealt to so many slots; only one slot per length is ranked row by row.
SLOTS = 1 << 12

_TAKE = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("passes", T.IntegerType()),
        T.StructField("extra", T.LongType()),
    ]
)


def word_count(text: Column) -> Column:
    """Words of a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    ``sizes`` holds ``source`` and ``size``. Sources in code-point order, NULL last, weigh
    ``weights`` in turn and share ``share`` times all words. No target exceeds
    ``max_passes`` times its source's size; what is cut off is shared again by weight
    among the others until none exceeds it.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    # Positions in a global sort: the sorted partitions are stored, then numbered from their offsets.
    placed = storage.checkpointed(
        totals.orderBy(F.col("source").asc_nulls_last()).withColumn("at", F.monotonically_increasing_id())
    )
    parts = placed.groupBy(F.shiftright("at", 33).alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    position = F.col("offset") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(position, F.lit(len(weights))) + 1).cast("int"))
    weighed = placed.withColumn("part", F.shiftright("at", 33)).join(offsets, "part").select(
        "source", "source_size", weight.cast("double").alias("weight")
    )
    weighed = storage.checkpointed(weighed)
    cap = F.col("source_size") * float(max_passes)
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level, below = 0.0, None
    while True:
        # Words per unit of weight: sources capped at the last level give their excess to the others.
        capped = F.col("weight") * F.lit(level) > cap
        got = weighed.agg(
            F.sum(F.when(capped, cap)), F.sum(F.when(~capped, F.col("weight"))), F.count_if(capped)
        ).first()
        if got[2] == below or not got[1]:
            break
        below = got[2]
        level = max(0.0, share * total - (got[0] or 0.0)) / got[1]
    return weighed.select("source", "source_size", F.least(F.col("weight") * F.lit(level), cap).alias("target"))


def _subset(counts: list[tuple[int, int]], budget: int) -> dict[int, int]:
    """How many of each length to take for the largest sum within ``budget``: bounded-knapsack over bit sets."""
    reach, steps, mask = 1, [], (1 << (budget + 1)) - 1
    for size, count in counts:
        left, unit = min(count, budget // size), 1
        while left > 0:  # multiples in powers of two cover every count up to the bound
            unit = min(unit, left)
            wider = reach | (reach << size * unit) & mask
            if wider != reach:
                steps.append((size, unit, reach))
                reach = wider
            left, unit = left - unit, unit * 2
        if reach >> budget & 1:
            break
    at, taken = reach.bit_length() - 1, {}
    for size, unit, before in reversed(steps):
        if not before >> at & 1:
            taken[size] = taken.get(size, 0) + unit
            at -= size * unit
    return taken


def fit_lengths(counts: list[tuple[int, int]], target: float) -> list[tuple[int, int, int]]:
    """Per length: whole passes over its documents and how many documents to take once more.

    ``counts`` pairs each length with its number of documents. No subset comes nearer to ``target`` from below if what
    whole passes leave of it is within the dynamic programme's budget. Of a larger rest, that budget is kept back
    from the equal parts, so there are texts of every length to meet the target with.
    """
    counts = sorted((s, n) for s, n in counts if s > 0 and n > 0)
    whole = sum(s * n for s, n in counts)
    if not whole:
        return []
    passes = int(target // whole)
    left = int(round(target - passes * whole))
    budget = max(KNAPSACK_WORDS, LONGEST * counts[-1][0])
    part = max(0, left - budget) / whole
    extra = {s: math.floor(n * part) for s, n in counts}
    left -= sum(s * k for s, k in extra.items())
    # What rounding down left over goes to the lengths that lost most by it.
    for s, n in sorted(counts, key=lambda c: (extra[c[0]] - c[1] * part, c[0])):
        if left <= budget:
            break
        if extra[s] < n:
            extra[s] += 1
            left -= s
    for s, k in _subset([(s, n - extra[s]) for s, n in counts if n > extra[s]], left).items():
        extra[s] += k
    return [(s, passes, extra[s]) for s, _ in counts]


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    fitted = fit_lengths(list(zip(rows["size"].tolist(), rows["n"].tolist())), float(rows["target"].iloc[0]))
    out = pd.DataFrame(fitted, columns=["size", "passes", "extra"])
    out.insert(0, "source", rows["source"].iloc[0])
    return out


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple = WEIGHTS,
    share: float = SHARE,
    seed: int = SEED,
    draw_col: str | None = None,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``id_col``, ``size`` (its words, 0 for NULL),
    ``source_size``, ``target`` (its source's), ``copies`` (0 to 2) and ``taken``
    (``size`` times ``copies``). Documents of equal length and source are drawn by a
    hash of ``draw_col`` (the id by default) and seed, so a rerun takes the same ones. Rows that repeat an id count
    as documents of their own. Texts without words get 0 copies. Other columns are ignored.
    """
    slot = F.pmod(F.xxhash64("draw", F.lit(seed)), F.lit(SLOTS)).cast("int")
    sized = storage.checkpointed(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(draw_col or id_col).alias("draw"),
            F.col(source_col).cast("string").alias("source"),
            word_count(F.col(text_col)).alias("size"),
        ).withColumn("slot", slot)
    )
    slots = sized.groupBy("source", "size", "slot").agg(F.count(F.lit(1)).alias("n"))
    targets = source_targets(sized, weights, share)
    slots = storage.checkpointed(join_with_nulls(slots, targets, ["source"]))
    lengths = slots.groupBy("source", "size").agg(F.sum("n").alias("n"), F.first("target").alias("target"))
    takes = lengths.groupBy("source").applyInPandas(_fit_source, _TAKE)
    # Slots are taken whole in order until the length's count is met; a window holds at most SLOTS rows.
    upto = Window.partitionBy("source", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    filled = slots.withColumn("before", F.sum("n").over(upto) - F.col("n"))
    quota = F.greatest(F.lit(0), F.least("n", F.coalesce("extra", F.lit(0)) - F.col("before")))
    plan = join_with_nulls(filled, takes, ["source", "size"], "left").select(
        "source", "size", "slot", "n", "source_size", "target", F.coalesce("passes", F.lit(0)).alias("passes"), quota.alias("quota")
    )
    rows = storage.checkpointed(join_with_nulls(sized, plan, ["source", "size", "slot"]))
    # Only a slot that is taken in part needs its rows ranked.
    in_part = (F.col("quota") > 0) & (F.col("quota") < F.col("n"))
    rank = F.row_number().over(Window.partitionBy("source", "size", "slot").orderBy(F.xxhash64("draw", F.lit(~seed)), "id"))
    drawn = rows.where(in_part).withColumn("again", rank <= F.col("quota"))
    settled = rows.where(~in_part).withColumn("again", F.col("quota") > 0)
    copies = F.col("passes") + F.col("again").cast("int")
    return settled.unionByName(drawn).select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (F.col("size") * copies).alias("taken"),
    )
