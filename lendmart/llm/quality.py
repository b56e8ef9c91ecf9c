"""Quality classifier: supervised embeddings of hashed words and character n-grams.

A document is the average of the learned vectors of its words and character
n-grams; a softmax layer turns it into class probabilities. The vectors are
trained by stochastic gradient descent in numpy on a bounded sample of
labelled documents. Scoring folds the output layer into the vectors, which
leaves one number per bucket, so a text costs a few passes over its
characters whatever the vectors' length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.llm import hashing

BUCKET_BITS = 16
NGRAMS = (3, 4)
DIM = 10
SAMPLE_ROWS = 4000
#: Single-document steps of gradient descent, whatever the size of the sample.
STEPS = 6_000
RATE = 0.5


def buckets_of(text: str) -> np.ndarray:
    """Buckets of all words, word pairs and character n-grams of the whole text, repeats included."""
    found = []
    for chars in hashing.blocks(text):
        found += [hashing.ngrams(chars, n) for n in NGRAMS]
        words = hashing.words(chars)
        # Neighbouring words by the difference of their hashes: all immediate repeats share one bucket.
        found += [words, np.diff(words) + np.uint64(1)]
    return hashing.bucket(np.concatenate(found), BUCKET_BITS).astype(np.uint16) if found else np.zeros(0, np.uint16)


@dataclass(frozen=True)
class Model:
    """``weights``: each bucket's share in the log-odds of label 1; ``bias``: the log-odds of an empty text."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        found = buckets_of(text)
        logit = self.bias + (float(self.weights[found].mean(dtype=np.float64)) if len(found) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(logit, -500, 500))))


def _descend(bags: list[tuple[int, np.ndarray, np.ndarray]], seed: int) -> Model:
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIM, 1 / DIM, (1 << BUCKET_BITS, DIM)).astype(np.float32)
    output, bias = np.zeros((DIM, 2), np.float32), np.zeros(2, np.float32)
    for step in range(STEPS if bags else 0):
        if step % len(bags) == 0:
            order = rng.permutation(len(bags))
        label, ids, shares = bags[order[step % len(bags)]]
        rate = RATE * (1 - step / STEPS)
        mean = shares @ vectors[ids]
        logits = mean @ output + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[label] -= 1
        back = output @ error
        output -= rate * np.outer(mean, error)
        bias -= 0.1 * rate * error
        # Shares are small; scaling them by the largest keeps the step of a document's main features at the rate.
        if len(ids):
            vectors[ids] -= rate * np.outer(shares / shares.max(), back)
    return Model((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train(examples: DataFrame, seed: int = 1) -> Model:
    """Train on a bounded table of ``text`` and ``label`` (0 or 1).

    Only feature shares reach the driver, at most one per bucket and document. Without
    examples every text scores 0.5.
    """

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, label in zip(batch.column(0), batch.column(1)):
                found = buckets_of(text.as_py())
                ids, counts = np.unique(found, return_counts=True)
                shares = (counts / max(1, len(found))).astype(np.float32)
                rows.append((label.as_py(), ids.tobytes(), shares.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["label", "ids", "shares"]
            )

    gathered = examples.select("text", "label").mapInArrow(bags, "label int, ids binary, shares binary").collect()
    gathered.sort(key=lambda r: (r.label, bytes(r.ids), bytes(r.shares)))  # the order of tasks doesn't matter
    return _descend(
        [(int(r.label > 0), np.frombuffer(r.ids, np.uint16), np.frombuffer(r.shares, np.float32)) for r in gathered], seed
    )


def scorer(model: Model) -> Callable[[Column], Column]:
    """A column function: the score of a whole text, 0 to 1, higher for label 1. NULL and empty texts score the bias."""

    @F.pandas_udf("double")
    def score_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(text or "") for text in texts], dtype="float64")

    return score_texts
