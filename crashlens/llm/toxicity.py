"""Toxicity scores from a classifier regularised by counterfactual sentences.

A word that names a group of people must not make a text toxic by itself.  For
every labelled text with such a word, the word is swapped for another of the
same kind, and training penalises the change of the score.  The model is a
logistic regression over the presence of words and of word beginnings (which
inflected and compound words share), chosen by how strongly they differ
between the two labels; it is small and travels to every task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from crashlens.llm.descent import minimise, sigmoid
from crashlens.llm.labelled import labelled_sample
from crashlens.llm.staging import staged
from crashlens.llm.texts import letter_table, slices, word_hashes

# Words that name groups of people, by kind; one is swapped for another of its kind.
IDENTITY_TERMS: tuple[tuple[str, ...], ...] = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "blind", "deaf", "elderly", "young"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
)


PREFIX_BYTES = (5, 7, 9)
LEAST_SURPRISE = 5.0


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(text, hash)`` of every word of every text and of its beginnings."""
    whole, bounds = word_hashes(texts, letter_table())
    parts = [word_hashes(texts, letter_table(), prefix=n)[0] ^ np.uint64(n) for n in PREFIX_BYTES]
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return np.tile(text, 1 + len(parts)), np.concatenate([whole, *parts])


def _term_features(terms: Sequence[str]) -> np.ndarray:
    """One row per term, each a single word: its own hash and its beginnings'."""
    return _features(pa.array(list(terms)))[1].reshape(-1, len(terms)).T


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the model's words, in order, with their weights."""

    words: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        text, hashes = _features(texts)
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[place] == hashes
        text, word = np.divmod(np.unique(text[known] * len(self.words) + place[known]), len(self.words))
        return sigmoid(self.intercept + np.bincount(text, self.weights[word], len(texts)))


def _feature_sets(texts: pa.Array) -> list[np.ndarray]:
    """The different features of each text."""
    text, hashes = _features(texts)
    order = np.argsort(text, kind="stable")
    ends = np.searchsorted(text[order], np.arange(len(texts) + 1))
    return [np.unique(hashes[order[a:b]]) for a, b in zip(ends[:-1], ends[1:])]


def _telling_features(sample: DataFrame, base: float, most: int) -> np.ndarray:
    """The features whose share of toxic texts lies furthest from ``base``, in deviations from chance.

    Spark counts them; only those chosen reach the driver, however long the texts are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = _feature_sets(part.column("text"))
                toxic = np.repeat(part.column("label").to_numpy() > 0, [len(s) for s in sets])
                found, place = np.unique(np.concatenate(sets), return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.bincount(place, minlength=len(found))),
                                                  pa.array(np.bincount(place, toxic, len(found)))], ["feature", "n", "toxic"])

    counted = sample.mapInArrow(count, "feature long, n long, toxic double").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    surprise = F.abs(F.col("toxic") - F.col("n") * base) / F.sqrt(F.col("n") * (base * (1 - base)) + 1)
    rows = (counted.select("feature", surprise.alias("surprise")).where(F.col("surprise") >= LEAST_SURPRISE)
            .orderBy(F.col("surprise").desc(), "feature").limit(most).collect())
    return np.array([r["feature"] for r in rows], np.int64).view(np.uint64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 10_000,
                 max_words: int = 1_000, fairness: float = 5.0,
                 identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
                 doc_id: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Train on at most ``max_rows`` labelled documents (1: toxic, 0: not).

    ``fairness`` weighs the squared change of the score when an identity term
    is swapped.  Without labelled rows the model scores every text 0.5.
    """
    sample = staged(labelled_sample(docs, labels, label, max_rows, doc_id, text), "labelled")
    total, toxic = sample.agg(F.count("*"), F.count_if(F.col("label") > 0)).first()
    base = min(max(toxic / total if total else 0.5, 1e-6), 1 - 1e-6)
    identity = [_term_features(kind) for kind in identity_terms]
    words = np.unique(np.concatenate([_telling_features(sample, base, max_words), *(kind.ravel() for kind in identity)]))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [np.flatnonzero(np.isin(words, s)).astype(np.int32).tobytes() for s in _feature_sets(part.column("text"))]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), part.column("label")], ["words", "label"])

    rows = sample.mapInArrow(known, "words binary, label int").collect()
    if not rows:
        return ToxicityModel(words, np.zeros(len(words)), 0.0)
    y = np.array([r["label"] > 0 for r in rows], float)
    sets = [np.frombuffer(r["words"], np.int32) for r in rows]
    r, c = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)

    # Each text with an identity term, and the words of its swapped sentence.
    swaps = []
    for kind in identity:
        ids = np.searchsorted(words, kind)
        for k, term in enumerate(ids):
            count = int((c == term[0]).sum())
            swaps += [(term, other, count / max(1, len(ids) - 1)) for j, other in enumerate(ids) if j != k and count]
    a, b, times = (np.array(x) for x in zip(*swaps)) if swaps else (np.zeros((0, 1), int), np.zeros((0, 1), int), np.zeros(0))

    def gradient(p: np.ndarray) -> np.ndarray:
        error = (sigmoid(p[-1] + np.bincount(r, p[c], len(y))) - y) / len(y)
        g = np.append(np.bincount(c, error[r], len(words)) + 1e-5 * p[:-1], error.sum())
        change = (2 * fairness * times * (p[a].sum(axis=1) - p[b].sum(axis=1)) / len(y))[:, None]
        np.add.at(g, a, change)
        np.add.at(g, b, -change)
        return g

    p = minimise(gradient, np.append(np.zeros(len(words)), np.log(base / (1 - base))), rate=0.2)
    return ToxicityModel(words, p[:-1], float(p[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "score") -> DataFrame:
    """``docs`` with ``output``, the probability that the whole text is toxic.

    Null and empty texts get the score of a text without known words.  A
    column named ``output`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(output)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(part.column(text)) for part in slices(batch, text)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))],
                                             [*batch.schema.names, output])

    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField(output, DoubleType())]))
