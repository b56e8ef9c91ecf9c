"""Benchmark passages, ranked search and whitening on small made-up rows, against brute-force versions."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lendmart.llm import decontamination, lexical_search, whitening

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, items string, spans int, terms int"  # the last three clash with working names
ITEMS = "item_id long, text string, query string"


def _lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


@pytest.fixture(scope="module")
def items():
    """Made-up questions: long and short ones, equal ones, one id twice, and some without id, text or words."""
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randrange(40)}" for _ in range(n)) for n in (10, 11, 25, 60)]
    return [*enumerate(texts), (4, texts[2]), (4, "Ärger?! im Öl"), (5, "w3"), (None, "zwei Wörter"), (6, None), (7, " ?!\x00 "), (10, texts[0].upper())]


@pytest.fixture(scope="module")
def docs(items):
    """Made-up documents around the questions, with odd separators, repeats, missing values and one long text."""
    rng = random.Random(2)
    rows = [(0, None), (1, ""), (2, "--- \x00 ..."), (3, "Ärger, IM öl: zwei\nWörter"), (None, "w1 w2 w3"), (None, "w1 w2 w3"), (4, "x" * 300_000)]
    for i in range(5, 60):
        words = [f"w{rng.randrange(60)}" for _ in range(rng.choice([3, 30, 300]))]
        at = rng.randrange(len(words))
        words[at:at] = (rng.choice(items)[1] or "").split()[: rng.choice([9, 10, 99])]
        rows.append((i, rng.choice([" ", ", ", "\n\n", "-"]).join(words).title()))
    return rows + [(60, rows[-1][1]), (60, rows[-1][1]), (61, " ".join(f"w{i % 997}" for i in range(30_000)))]


def _frames(spark, docs, items):
    return (
        spark.createDataFrame([(*d, "s", 1, 2) for d in docs], DOCS).repartition(3),
        spark.createDataFrame([(*i, "q") for i in items], ITEMS),
    )


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 100])
def test_passages_against_brute_force(spark, docs, items, part_bytes):
    windows = {}
    for name, text in items:
        words = WORD.findall(_lower(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add("" if name is None else str(name))

    def expected(text):
        words, hit, names = WORD.findall(_lower(text)), set(), set()
        for pattern, owners in windows.items():
            for i in range(len(words) - len(pattern) + 1):
                if tuple(words[i : i + len(pattern)]) == pattern:
                    hit.update(range(i, i + len(pattern)))
                    names |= owners
        return len(words), sorted(names), sorted(hit)

    found = decontamination.find_passages(*_frames(spark, docs, items), part_bytes=part_bytes).collect()
    got = [(r["doc_id"], r["n_words"], r["items"], [w for s in r["spans"] for w in range(s["first"], s["last"] + 1)]) for r in found]
    key = lambda row: (str(row[0]), row[1])
    assert sorted(got, key=key) == sorted(((i, *expected(t)) for i, t in docs), key=key)
    texts = dict(docs)
    for r in found:  # the characters that a span names are its words
        words = WORD.findall(_lower(texts[r["doc_id"]]))
        for s in r["spans"]:
            assert WORD.findall(_lower(texts[r["doc_id"]][s["start"] : s["end"]])) == words[s["first"] : s["last"] + 1]


def test_passages_of_empty_tables(spark, docs, items):
    some, asked = _frames(spark, docs, items)
    assert decontamination.find_passages(some.limit(0), asked).isEmpty()
    rows = decontamination.find_passages(some, asked.limit(0)).collect()
    assert len(rows) == len(docs) and not any(r["items"] or r["spans"] for r in rows)


def _ranking(docs, text):
    found = [(i, Counter(WORD.findall(_lower(t)))) for i, t in docs]
    n, total = sum(bool(c) for _, c in found), sum(c.total() for _, c in found)
    weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in found) + 1))) for t in set(WORD.findall(_lower(text)))}
    scores = [
        (-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * c.total() * n // total))) for t, w in weights.items()), i is None, i or 0) for i, c in found
    ]
    return [(None if none else i, -s) for s, none, i in sorted(scores) if s < 0][:10]


@pytest.mark.parametrize("part_terms", [lexical_search.PART_TERMS, 30])
def test_search_against_brute_force(spark, docs, items, part_terms):
    rows = lexical_search.search(*_frames(spark, docs, items), part_terms=part_terms).collect()
    got = Counter((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in rows)
    assert got == Counter((i, rank + 1, *hit) for i, text in items for rank, hit in enumerate(_ranking(docs, text)))


def test_search_of_empty_tables(spark, docs, items):
    some, asked = _frames(spark, docs, items)
    assert lexical_search.search(some.limit(0), asked).isEmpty() and lexical_search.search(some, asked.limit(0)).isEmpty()


def test_bounds_are_never_below_the_score_and_mostly_exclude():
    rng = np.random.default_rng(0)
    vocabulary = np.unique(rng.integers(-(2**63), 2**63 - 1, 3000))
    lengths = rng.integers(1, 200, 500)
    flat = vocabulary[(rng.random(lengths.sum()) ** 3 * len(vocabulary)).astype(int)]
    places, weights = np.arange(0, len(vocabulary), 100), rng.integers(1, 9000, len(vocabulary)).astype(float)
    bounds = lexical_search._bounds(flat, lengths, 10 + lengths, 16 * 256, vocabulary, [(places, weights[places])])[0]
    starts = np.cumsum(lengths) - lengths
    counts = [np.bincount(np.searchsorted(vocabulary, flat[s : s + n]), minlength=len(vocabulary))[places] for s, n in zip(starts, lengths)]
    scores = np.array([weights[places] @ lexical_search._gain(c, 10 + n) for c, n in zip(counts, lengths)])
    assert (bounds >= scores).all() and (bounds >= np.sort(scores)[-10]).sum() < 50


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64])
def test_eigenvectors_of_odd_matrices(size):
    rng = np.random.default_rng(size)
    some = rng.standard_normal((size, size))
    turned, _ = np.linalg.qr(some)
    repeated = turned @ np.diag(rng.integers(1, 4, size).astype(float)) @ turned.T
    for matrix in (some @ some.T, (repeated + repeated.T) / 2, np.eye(size), np.ones((size, size)), np.zeros((size, size)), np.diag(2.0 ** -np.arange(size))):
        axes = whitening.eigenvectors(matrix)
        values = np.einsum("ij,ik,kj->j", axes, matrix, axes)
        scale = max(1.0, np.linalg.norm(matrix))
        assert np.allclose(axes.T @ axes, np.eye(size), atol=1e-13)
        assert np.allclose(matrix @ axes, axes * values, atol=1e-13 * scale) and np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13 * scale)


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(4)
    good = (rng.standard_normal((300, 5)) @ rng.standard_normal((5, 5)) + 1e6).tolist()
    good = [[*v, v[0]] for v in good]  # one dimension repeats another
    bad = [None, [], [1.0] * 4, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [1.0] * 5 + [float("inf")]]
    frame = spark.createDataFrame([(i, v, 0.0) for i, v in enumerate(good + bad)], "vec_id long, vector array<double>, whitened double").repartition(3)
    rows = whitening.complete(frame)
    assert rows.count() == len(good)
    model = whitening.fit(rows)
    got = np.array([r["whitened"] for r in whitening.whiten(rows, model).orderBy("vec_id").collect()])
    assert got.shape == (300, 5) and np.allclose(np.cov(got.T, bias=True), np.eye(5), atol=1e-8) and model.explained.sum() == pytest.approx(1)
    assert (np.diff(model.variances) <= 0).all() and len(whitening.fit(rows, components=2).variances) == 2
    assert whitening.fit(whitening.complete(frame.limit(0))) is None and len(whitening.fit(frame.where("vec_id = 3")).variances) == 0
    assert [r["whitened"] for r in whitening.whiten(frame.where("vec_id = 3"), whitening.fit(frame.where("vec_id = 3"))).collect()] == [[]]
