"""Toxicity by multiple-instance learning.

Only whole documents are labelled.  A document is toxic if any of its sentences
is, so the sentences' probabilities are combined by noisy-or, and the sentence
model is trained through that combination.  It then also tells which sentences
offend.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 18
STEM = 4
# At most so many labelled documents train the model, chosen by a hash of their id.
TRAIN_DOCS = 5_000
KNOWN_WORDS = 300_000


def _bucket(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS


def _words(sentence: str) -> set[str]:
    """The different words in lower case; lower-casing the text first could move its sentences."""
    return set(map(str.lower, WORD.findall(sentence)))


def _features(word: str) -> tuple[int, int]:
    """Buckets of a word and of its stem, which inflected forms share."""
    return _bucket(word), _bucket(f"{word[:STEM]}-")


@dataclass
class SentenceModel:
    """Log-odds that a sentence offends: a bias, and a weight per bucket of the
    different words and stems in it."""

    bias: float
    weights: np.ndarray


def noisy_or(log_odds: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sentence probabilities, and per document the log-probability that no sentence offends."""
    clean = -np.logaddexp(0, log_odds)
    return 1 - np.exp(clean), np.add.reduceat(clean, starts)


def fit_sentences(docs: list[list[np.ndarray]], labels: np.ndarray, steps: int = 150, rate: float = 0.15, decay: float = 5e-5) -> SentenceModel:
    """Trains on documents given as the word buckets of their sentences.

    Full-batch Adam on the likelihood of the document labels; ``decay`` pulls
    the weights of words that explain nothing to zero.
    """
    sentences = [s for d in docs for s in d]
    used, words = np.unique(np.concatenate(sentences), return_inverse=True)
    words = words.astype(np.int32)
    of = np.repeat(np.arange(len(sentences), dtype=np.int32), [len(s) for s in sentences])
    sizes = np.array([len(d) for d in docs])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    w = np.zeros(len(used) + 1)
    w[-1] = -5.0
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        log_odds = np.bincount(of, w[:-1][words], len(sentences)) + w[-1]
        p, none = noisy_or(log_odds, starts)
        toxic = np.maximum(-np.expm1(none), 1e-9)
        pull = np.where(labels > 0, -np.exp(none) / toxic, 1.0)
        slope = np.repeat(pull, sizes) * p
        grad = np.append(np.bincount(words, slope[of], len(used)), slope.sum()) / len(docs)
        grad[:-1] += decay * np.sign(w[:-1])
        mean = 0.9 * mean + 0.1 * grad
        square = 0.999 * square + 0.001 * grad**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(BUCKETS)
    weights[used] = w[:-1]
    return SentenceModel(float(w[-1]), weights)


def train(docs: DataFrame, labels: DataFrame, id_col: str, text: str, label: str, max_docs: int) -> SentenceModel:
    """Fits on at most ``max_docs`` labelled documents; null labels are left out.

    Without labels of both kinds every sentence gets the same small probability.
    """
    known = labels.filter(F.col(label).isNotNull()).select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("y"))
    known = known.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(max_docs)

    def buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for y, t in zip(b["y"], b["text"]):
                found = [{f for w in _words(s) for f in _features(w)} for s in SENTENCE.findall(t)]
                found = [s for s in found if s] or [{_bucket("")}]
                flat = np.array([w for s in found for w in s], np.int32)
                rows.append((y, flat.tobytes(), np.array([len(s) for s in found], np.int32).tobytes()))
            yield pd.DataFrame(rows, columns=["y", "words", "sizes"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(known), "id").mapInPandas(buckets, "y int, words binary, sizes binary").toPandas()
    if sample["y"].nunique() < 2:
        return SentenceModel(-5.0, np.zeros(BUCKETS))
    parsed = [
        np.split(np.frombuffer(w, np.int32), np.cumsum(np.frombuffer(s, np.int32))[:-1])
        for w, s in zip(sample["words"], sample["sizes"])
    ]
    return fit_sentences(parsed, sample["y"].to_numpy())


class _Weights(dict):
    """Weights by word, each hashed once."""

    def __init__(self, by_bucket: np.ndarray):
        self.by_bucket = by_bucket.tolist()

    def __missing__(self, word: str) -> float:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = sum(self.by_bucket[f] for f in _features(word))
        return self[word]


def score_documents(docs: DataFrame, model: SentenceModel, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, score, offending) per row.

    ``score`` is the probability that some sentence offends; a text without
    words, or null, scores like one sentence without known words.  ``offending``
    lists the sentences with probability 0.5 or more as start:end in characters.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bias, weights = shared.value[0], _Weights(shared.value[1])
        for b in batches:
            rows = []
            for t in b["text"]:
                spans = [m.span() for m in SENTENCE.finditer(t)]
                odds = [sum(map(weights.__getitem__, _words(t[a:z]))) for a, z in spans]
                p, none = noisy_or(np.array(odds or [0.0]) + bias, np.array([0]))
                found = [f"{spans[k][0]}:{spans[k][1]}" for k in np.flatnonzero(p >= 0.5) if odds]
                rows.append((-np.expm1(none[0]), ",".join(found)))
            result = pd.DataFrame(rows, columns=["score", "offending"])
            result.insert(0, "id", b["id"].to_numpy())
            yield result

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInPandas(scored, f"id {docs.schema[id_col].dataType.simpleString()}, score double, offending string")
