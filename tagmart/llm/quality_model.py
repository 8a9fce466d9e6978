"""A learned quality score: subword embeddings averaged per document, with a softmax on top.

Every word contributes the vectors of its hashed spelling and of its hashed character n-grams. A word that equals the one
before it contributes one more vector, as does one that ends a three-word sequence seen earlier in the text. A document is the mean of all these vectors.
Vectors and output weights are learned together by stochastic gradient descent. As everything after the lookup is
linear up to the softmax, a fitted model is one number per hash bucket, and scoring sums those.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagmart.llm.labelled import sample_labelled

BUCKETS = 1 << 16
SIZES = (2, 3, 4)
TRAIN_ROWS = 4000
DIMENSIONS = 8
EPOCHS = 5
RATE = 0.5
#: Distinct words whose sums a worker remembers before it starts afresh.
MEMORY = 500_000
#: Bytes of a word whose n-grams are held at a time; without spaces, a whole text is one word.
STRETCH = 1 << 14
#: Buckets of the two kinds of repetition.
STUTTER, REPEAT = (crc32(name) % BUCKETS for name in (b"\0stutter", b"\0repeat"))


def word_buckets(word: bytes) -> Iterator[list[int]]:
    """The hash buckets of a word, in lists of bounded length: its spelling and its character n-grams with the word's edges marked."""
    edged = b"<%b>" % word
    yield [crc32(word) % BUCKETS]
    for start in range(0, len(edged), STRETCH):
        yield [crc32(edged[i : i + n]) % BUCKETS for n in SIZES for i in range(start, min(start + STRETCH, len(edged) - n + 1))]


def repetition(words: list[bytes]) -> dict[int, int]:
    """How often a word equals the one before it, and how often three words in a row occurred before."""
    return {STUTTER: sum(map(eq, words, words[1:])), REPEAT: max(0, len(words) - 2) - len(set(zip(words, words[1:], words[2:])))}


def _bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    words = text.encode().split()
    counts: Counter[int] = Counter(repetition(words))
    for word, n in Counter(words).items():
        for buckets in word_buckets(word):
            for bucket in buckets:
                counts[bucket] += n
    weights = np.array(list(counts.values()), np.float32)
    return np.array(list(counts)), weights / max(1, weights.sum())


@dataclass(frozen=True)
class QualityModel:
    """The logit that each hash bucket adds, and the logit of a text without words."""

    weights: bytes
    bias: float

    @staticmethod
    def fit(texts: list[str], labels: list[int], seed: int = 0) -> QualityModel:
        """Learn from labelled texts; with one class or none, every score is that class's share (or a half)."""
        share = (sum(labels) + 1) / (len(labels) + 2)
        if len(set(labels)) < 2:
            return QualityModel(bytes(4 * BUCKETS), float(np.log(share / (1 - share))))
        rng = np.random.default_rng(seed)
        vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
        output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.log(np.array([1 - share, share], np.float32))
        output[:] = rng.normal(0, 0.1, output.shape)
        bags, wanted = [_bag(t) for t in texts], np.eye(2, dtype=np.float32)[labels]
        for epoch in range(EPOCHS):
            rate = RATE * (1 - epoch / EPOCHS)
            for i in rng.permutation(len(bags)):
                buckets, weights = bags[i]
                mean = weights @ vectors[buckets]
                scores = np.exp(mean @ output + bias)
                error = scores / scores.sum() - wanted[i]
                # Means of many vectors move little, so the vectors' own steps are scaled up by the bag's spread.
                vectors[buckets] -= (rate / (weights @ weights)) * np.outer(weights, output @ error)
                output -= rate * np.outer(mean, error)
                bias -= 0.1 * rate * error
        return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype("<f4").tobytes(), float(bias[1] - bias[0]))


class Scorer:
    def __init__(self, model: QualityModel):
        self.weights = np.frombuffer(model.weights, "<f4").tolist()
        self.bias = model.bias
        self.words: dict[bytes, complex] = {}

    def score(self, text: bytes | None) -> float:
        """The probability of label 1."""
        words = text.split() if text else []
        known = self.words
        if len(known) > MEMORY:
            known.clear()
        for word in set(words).difference(known):
            known[word] = sum(complex(sum(map(self.weights.__getitem__, buckets)), len(buckets)) for buckets in word_buckets(word))
        again = sum(complex(self.weights[bucket], 1) * n for bucket, n in repetition(words).items())
        total = sum(map(known.__getitem__, words), again)
        return float(1 / (1 + np.exp(-(self.bias + total.real / max(1, total.imag)))))


@lru_cache(maxsize=2)
def _scorer(model: QualityModel) -> Scorer:
    return Scorer(model)


def fit_quality(docs: DataFrame, labels: DataFrame, target: str = "quality", rows: int = TRAIN_ROWS) -> QualityModel:
    """Learn from up to ``rows`` labelled documents outside the held-out fifth."""
    sample = sample_labelled(docs, labels, target, rows)
    return QualityModel.fit([r.text for r in sample], [r.label for r in sample])


def score_quality(text: Column, model: QualityModel) -> Column:
    """The probability (0 to 1) that a text has label 1; null and empty texts get the model's prior."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _scorer(model)
        for texts in batches:
            yield pa.array([scorer.score(t) for t in texts.cast(pa.binary()).to_pylist()], pa.float64())

    return F.arrow_udf(score, "double")(text)
