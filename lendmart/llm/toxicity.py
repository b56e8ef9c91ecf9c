"""Toxicity scores from a lexicon, its misspellings and the words around each hit.

Terms come from a short list of common insults and from labelled examples:
word stems found in toxic documents and practically nowhere else. Whole
texts are searched for words that begin with a term, and for misspelled
terms through a trie with edit-distance automata. A window around every hit tells whether it
is quoted or reported rather than said. A logistic model fitted to the
examples turns the counts of direct and quoted hits into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.llm.lexicon import INSULTS, FuzzyTrie
from lendmart.sources import storage

SAMPLE_ROWS = 8000
WINDOW_CHARS = 60
STEM_CHARS = range(4, 9)
#: A learned stem stands in at least this many toxic examples ...
MIN_TOXIC = 5
#: ... and would fall on toxic ones alone by chance with a probability of exp(-MIN_EVIDENCE).
MIN_EVIDENCE = 11.0
#: Words ruled out are remembered per task, up to this many.
REMEMBERED = 300_000

_WORDS = re.compile(r"\w+")
_QUOTES = "\"“”„«»‹›‘"
_REPORTED = re.compile(
    r"\b(said|says|called|calls|wrote|quote|quoted|word|term|sagte|nannte|schrieb|wort|dit|appelé|écrit|mot|dijo|llamó|escribió|palabra)\b"
)
#: Log-odds before any example: a base rate, then direct, quoted, misspelled and misspelled quoted hits (log counts).
_PRIOR = np.array([-3.0, 4.0, 1.0, 2.5, 0.5])
_PRIOR_WEIGHT = np.array([0.05, 0.2, 1.0, 1.0, 1.0])


def _quoted(text: str, start: int, end: int) -> bool:
    """Whether the window around a hit has it in quotation marks or reports it."""
    before, after = text[max(0, start - WINDOW_CHARS) : start], text[end : end + WINDOW_CHARS]
    marks = sum(before.count(q) for q in _QUOTES)
    return (marks % 2 == 1 and any(q in after for q in _QUOTES)) or bool(_REPORTED.search(before))


@dataclass
class Matcher:
    """Counts a text's hits: direct, quoted, misspelled direct, misspelled quoted.

    A listed insult is a whole word; a learned stem may have any ending.
    """

    stems: frozenset[str]
    ordinary: frozenset[str] = frozenset()  # near misses that clean texts use as words of their own
    _trie: FuzzyTrie = field(init=False, repr=False)
    _passed: set[str] = field(default_factory=set, repr=False)

    def __post_init__(self):
        self._trie = FuzzyTrie(INSULTS, self.stems)
        self._insults = frozenset(INSULTS)
        self._lengths = sorted({len(s) for s in self.stems})

    def kind(self, word: str) -> int:
        """0: the word is an insult or begins with a stem; 2: it is a misspelling of either; -1: neither."""
        if word in self._insults or any(word[:n] in self.stems for n in self._lengths):
            return 0
        return 2 if self._trie.matches(word) and word not in self.ordinary else -1

    def found(self, lowered: str) -> dict[str, int]:
        """The text's distinct words that are hits, with their kind."""
        new = set(_WORDS.findall(lowered)) - self._passed
        hits = {w: k for w in new if (k := self.kind(w)) >= 0}
        if len(self._passed) > REMEMBERED:
            self._passed.clear()
        self._passed |= new - hits.keys()
        return hits

    def counts(self, text: str) -> list[int]:
        lowered, out = text.lower(), [0, 0, 0, 0]
        if hits := self.found(lowered):
            for m in _WORDS.finditer(lowered):
                if (kind := hits.get(m[0])) is not None:
                    out[kind + _quoted(lowered, *m.span())] += 1
        return out


@dataclass(frozen=True)
class Model:
    stems: frozenset[str]
    ordinary: frozenset[str]
    weights: np.ndarray


def _features(counts: np.ndarray) -> np.ndarray:
    return np.column_stack((np.ones(len(counts)), np.log1p(counts)))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def _fit(counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, drawn to the prior weights where examples say little."""
    x, weights = _features(counts), _PRIOR.copy()
    for _ in range(30):
        p = _sigmoid(x @ weights)
        slope = x.T @ (p - labels) + _PRIOR_WEIGHT * (weights - _PRIOR)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(_PRIOR_WEIGHT)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 2.0 / max(1e-9, np.abs(step).max()))
    return weights


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean examples hold each word beginning."""
    for batch in batches:
        toxic, clean = Counter(), Counter()
        for text, label in zip(batch.column(0), batch.column(1)):
            words = {w for w in set(_WORDS.findall(text.as_py().lower())) if not w[0].isdigit()}
            (toxic if label.as_py() > 0 else clean).update({w[:n] for w in words for n in STEM_CHARS if len(w) >= n})
        # Stems that no toxic example holds can't become terms, but other tasks may hold some.
        stems = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(stems, pa.string()), pa.array([toxic[s] for s in stems], pa.int64()), pa.array([clean[s] for s in stems], pa.int64())],
            ["stem", "toxic", "clean"],
        )


def _learned_stems(examples: DataFrame, base_rate: float) -> list[str]:
    """Word beginnings that mark toxic examples."""
    totals = (
        examples.mapInArrow(_stem_counts, "stem string, toxic long, clean long")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    evidence = F.col("toxic") * float(-np.log(base_rate)) + F.col("clean") * float(np.log(0.02))
    telling = totals.where((F.col("toxic") >= MIN_TOXIC) & (evidence >= MIN_EVIDENCE))
    # Each stands in several toxic examples, whose number is bounded by the sample.
    candidates = frozenset(r["stem"] for r in telling.select("stem").collect())

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = (set(_WORDS.findall(text.as_py().lower())) for text in batch.column(0))
            stems = [sorted({w[:n] for w in ws for n in STEM_CHARS} & candidates) for ws in words]
            yield pa.RecordBatch.from_arrays([pa.array(stems, pa.list_(pa.string()))], ["stems"])

    toxic = examples.where("label > 0").select("text").mapInArrow(held, "stems array<string>").collect()
    return _cover([set(r["stems"]) for r in toxic])


def _cover(documents: list[set[str]]) -> list[str]:
    """The fewest stems that explain the documents, greedily: rare words of one text explain nothing more."""
    kept, open_documents = [], documents
    while True:
        gains = Counter(stem for stems in open_documents for stem in stems)
        best = max(gains, key=lambda s: (gains[s], len(s), s), default=None)
        if best is None or gains[best] < MIN_TOXIC:
            return kept
        kept.append(best)
        open_documents = [stems for stems in open_documents if best not in stems]


def train(examples: DataFrame) -> Model:
    """Learn terms and weights from a bounded table of ``text`` and ``label`` (1: toxic).

    Without examples, or with one class only, the listed insults and the prior weights stand.
    """
    examples = storage.checkpointed(examples)  # read several times
    sizes = {r["label"]: r["count"] for r in examples.groupBy((F.col("label") > 0).alias("label")).count().collect()}
    both = len(sizes) == 2
    known = frozenset(_learned_stems(examples, sizes[True] / sum(sizes.values())) if both else ())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(known)
        for batch in batches:
            rows = []
            for text, label in zip(batch.column(0), batch.column(1)):
                lowered, toxic = text.as_py().lower(), int(label.as_py() > 0)
                near = [] if toxic else [w for w, k in matcher.found(lowered).items() if k == 2]
                rows.append((toxic, matcher.counts(lowered), near))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.list_(pa.int64()), pa.list_(pa.string())))],
                ["label", "counts", "near"],
            )

    rows = examples.mapInArrow(counted, "label int, counts array<long>, near array<string>").collect()
    ordinary = frozenset(w for r in rows for w in r["near"])
    if not both:
        return Model(known, ordinary, _PRIOR)
    counts = np.array([r["counts"] for r in rows], dtype=float)
    labels = np.array([r["label"] for r in rows], dtype=float)
    order = np.lexsort((*counts.T, labels))
    return Model(known, ordinary, _fit(counts[order], labels[order]))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1, higher: toxic likelier), ``hits`` and ``quoted_hits`` of every row.

    Whole texts are read; a NULL or empty text has no hits. Ids are whole numbers; other columns are ignored.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(model.stems, model.ordinary)
        for batch in batches:
            counts = np.array([matcher.counts(text.as_py()) for text in batch.column(1)], dtype=np.int64).reshape(-1, 4)
            columns = (_sigmoid(_features(counts) @ model.weights), counts.sum(axis=1), counts[:, 1] + counts[:, 3])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], [id_col, "score", "hits", "quoted_hits"])

    rows = docs.select(F.col(id_col).cast("long").alias(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    return rows.mapInArrow(scored, f"`{id_col}` long, score double, hits long, quoted_hits long")
