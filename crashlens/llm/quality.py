"""Quality grades by ordinal regression on hashed text.

Rated documents teach one set of weights over hashed features (words, the
shapes of words, words said twice in a row) and an ordered threshold between
each two grades: the cumulative-link model P(grade >= k) = s(w.x - t_k).  Every
text gets its expected grade and the probability of reaching a wanted grade,
on which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from crashlens.llm.descent import minimise, sigmoid
from crashlens.llm.labelled import labelled_sample
from crashlens.llm.texts import letter_table, shape_table, slices, word_hashes

BUCKETS = 1 << 15
SCALE = 8.0


def hashed_shares(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Feature families ``(text, bucket, value)``: within a family the values of
    one text sum to :data:`SCALE`, so its length doesn't matter."""
    words, word_bounds = word_hashes(texts, letter_table())
    shapes, shape_bounds = word_hashes(texts, shape_table(), squeeze=True)
    whole, whole_bounds = word_hashes(texts)
    twice = np.zeros(len(whole), np.int64)
    twice[1:] = whole[1:] == whole[:-1]
    out = []
    for bounds, bucket in ((word_bounds, words % np.uint64(BUCKETS)),
                           (shape_bounds, shapes % np.uint64(BUCKETS) + np.uint64(BUCKETS)),
                           (whole_bounds, twice + 2 * BUCKETS)):
        counts = np.diff(bounds)
        text = np.repeat(np.arange(len(counts)), counts)
        out.append((text, bucket.astype(np.int64), SCALE / counts[text]))
    return out


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, the grades in order, and the thresholds between them."""

    weights: np.ndarray
    grades: tuple[int, ...]
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """P(grade >= k) for each text and each grade but the lowest."""
        z = sum(np.bincount(t, self.weights[b] * v, len(texts)) for t, b, v in hashed_shares(texts))
        return sigmoid(z[:, None] - self.thresholds[None, :])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 10_000,
                doc_id: str = "doc_id", text: str = "text") -> QualityModel:
    """Train on at most ``max_rows`` rated documents; any ordered integer grades.

    With fewer than two different grades nothing can be learnt: every text
    then gets the one grade there is, or 0.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                families = hashed_shares(part.column("text"))
                t, b, v = (np.concatenate(x) for x in zip(*families))
                key, place = np.unique(t * (2 * BUCKETS + 2) + b, return_inverse=True)
                value, owner = np.bincount(place, v, len(key)), key // (2 * BUCKETS + 2)
                ends = np.searchsorted(owner, np.arange(part.num_rows + 1))
                cut = list(zip(ends[:-1], ends[1:]))
                bucket = (key % (2 * BUCKETS + 2)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bucket[i:j].tobytes() for i, j in cut], pa.binary()),
                     pa.array([value[i:j].astype(np.float32).tobytes() for i, j in cut], pa.binary()),
                     part.column("label")], ["buckets", "shares", "label"])

    rows = (labelled_sample(docs, labels, label, max_rows, doc_id, text)
            .mapInArrow(features, "buckets binary, shares binary, label int").collect())
    grades = tuple(sorted({r["label"] for r in rows}))
    size = 2 * BUCKETS + 2
    if len(grades) < 2:
        return QualityModel(np.zeros(size), grades or (0,), np.zeros(0))
    buckets = [np.frombuffer(r["buckets"], np.int32) for r in rows]
    r = np.repeat(np.arange(len(rows)), [len(x) for x in buckets])
    c = np.concatenate(buckets)
    v = np.concatenate([np.frombuffer(x["shares"], np.float32) for x in rows])
    y = np.searchsorted(grades, [x["label"] for x in rows])
    k = len(grades) - 1
    reached = np.array([(y >= j + 1).mean() for j in range(k)])
    # The first threshold is free; each later one lies a positive step above it.
    first = -np.log(reached / (1 - reached))
    start = np.concatenate([np.zeros(size), first[:1], np.log(np.maximum(np.diff(first), 1e-2))])

    def gradient(p: np.ndarray) -> np.ndarray:
        steps = np.exp(p[size + 1:])
        t = np.concatenate([[-np.inf], p[size] + np.concatenate([[0.0], np.cumsum(steps)]), [np.inf]])
        z = np.bincount(r, p[c] * v, len(y))
        with np.errstate(over="ignore", invalid="ignore"):
            low, high = sigmoid(z - t[y]), sigmoid(z - t[y + 1])
        low, high = np.where(y == 0, 1.0, low), np.where(y == k, 0.0, high)
        chance = np.maximum(low - high, 1e-12)
        by_low, by_high = low * (1 - low) / chance / len(y), high * (1 - high) / chance / len(y)
        g = np.bincount(c, (by_high - by_low)[r] * v, size) + 1e-5 * p[:size]
        by_threshold = (np.bincount(y, by_low, k + 1)[1:] - np.bincount(y, by_high, k + 1)[:-1])
        later = np.cumsum(by_threshold[::-1])[::-1]
        return np.concatenate([g, later[:1], later[1:] * steps])

    p = minimise(gradient, start, steps=300, rate=0.1)
    thresholds = p[size] + np.concatenate([[0.0], np.cumsum(np.exp(p[size + 1:]))])
    return QualityModel(p[:size], grades, thresholds)


def grade_documents(docs: DataFrame, model: QualityModel, wanted: int | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``tail_probability``.

    The latter is P(grade >= ``wanted``), by default of the grade above the
    lowest.  Null and empty texts have no features, so the thresholds alone
    grade them.  Columns of these names are replaced.
    """
    wanted = model.grades[min(1, len(model.grades) - 1)] if wanted is None else wanted
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("expected_grade", "tail_probability")

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        steps, column = np.diff(m.grades).astype(float), int(np.searchsorted(m.grades, wanted)) - 1
        for batch in batches:
            tails = np.concatenate([np.zeros((0, len(steps))), *(m.tails(p.column(text)) for p in slices(batch, text))])
            beyond = np.zeros(batch.num_rows) if column >= len(steps) else np.ones(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(m.grades[0] + tails @ steps),
                 pa.array(tails[:, column] if 0 <= column < len(steps) else beyond)],
                [*batch.schema.names, "expected_grade", "tail_probability"])

    return kept.mapInArrow(grade, StructType([*kept.schema.fields, StructField("expected_grade", DoubleType()),
                                              StructField("tail_probability", DoubleType())]))


def select_documents(docs: DataFrame, model: QualityModel, wanted: int | None = None, least: float = 0.5,
                     text: str = "text") -> DataFrame:
    """The graded documents that reach the wanted grade with probability ``least``."""
    return grade_documents(docs, model, wanted, text).where(F.col("tail_probability") >= least)
