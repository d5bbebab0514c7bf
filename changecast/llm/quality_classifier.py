"""Document quality scores learned from preference pairs (Bradley-Terry).

Of two labelled documents the good one is preferred.  The chance of that is the logistic function of the difference
of their scores, and scores are linear in features of the whole text, so the weights come from a logistic regression
on feature differences.  The cut between good and bad is a quantile of the scores: as many labelled documents lie
below it as are labelled bad.  The weights come from a bounded sample, the cut from all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changecast.llm.storage import stored

LABELLED_ROWS = 20_000  # labelled documents to learn from, at most; a fixed pseudo-random choice
PAIRS = 200_000
THRESHOLD = 0.3  # the score at the quantile cut
MARKS = b"!?.,;:|#*$%&<>@/-_()\"'"
FEATURES = 9 + len(MARKS)


def text_features(text: str | None) -> list[float]:
    """Length, variety and repetition of words and shares of character kinds, over the whole text."""
    data = (text or "").encode()
    words, size = data.split(), max(1, len(data))
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n = max(1, len(words))
    same = sum(a == b for a, b in zip(words, words[1:]))
    return [np.log1p(len(words)) / 10, len(set(words)) / n, (len(set(words)) / n) * np.log1p(n) / 10, same / n,
            min(30.0, sum(map(len, words)) / n) / 10, counts[65:91].sum() / size, counts[48:58].sum() / size,
            counts[128:].sum() / size, counts[10] / size, *np.sqrt(counts[list(MARKS)] / size).tolist()]


@dataclass(frozen=True)
class Ranker:
    """Weights of the features and the raw score that separates good from bad."""

    weights: np.ndarray
    cut: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """0 to 1, increasing with quality; ``THRESHOLD`` at the cut."""
        raw = features @ self.weights - self.cut + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(raw, -500, 500)))


def fit_ranker(features: np.ndarray, labels: np.ndarray, pairs: int = PAIRS, penalty: float = 1e-3, seed: int = 7) -> Ranker:
    """Newton's method on the mean logistic loss of random good-bad pairs.  With one kind of label all scores tie."""
    good, bad = features[labels == 1], features[labels == 0]
    weights = np.zeros(features.shape[1])
    if not len(good) or not len(bad):
        return Ranker(weights, 0.0 if len(good) or not len(bad) else np.inf)
    draw = np.random.default_rng(seed)
    differences = good[draw.integers(len(good), size=pairs)] - bad[draw.integers(len(bad), size=pairs)]
    for _ in range(30):
        miss = 1 / (1 + np.exp(np.clip(differences @ weights, -500, 500)))
        slope = penalty * weights - differences.T @ miss / pairs
        bend = (differences * (miss * (1 - miss))[:, None]).T @ differences / pairs + penalty * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return Ranker(weights, float(np.quantile(features @ weights, len(bad) / len(features))))


def value_at(values: DataFrame, rank: int) -> float:
    """The value at a rank, from 0, of a table's column ``raw``: buckets are counted and the one with the rank is split again."""
    low, high = values.agg(F.min("raw"), F.max("raw")).first()
    while low < high:
        bucket = F.floor((F.col("raw") - low) / (high - low) * 4096)
        counts = values.where(F.col("raw").between(low, high)).groupBy(bucket.alias("bucket")).agg(F.count("*"), F.min("raw"), F.max("raw"))
        for _, count, low, high in sorted(counts.collect()):
            if rank < count:
                break
            rank -= count
    return low


def measure_documents(documents: DataFrame) -> DataFrame:
    """Store ``doc_id`` and ``features`` of every row, so that later steps move these and not the texts.

    Null texts measure like empty ones.  Null ids and repeated rows are kept; other columns are not read.
    """
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([text_features(text.as_py()) for text in batch.column(1)], dtype=np.float32)
            ends = pa.array(np.arange(len(features) + 1, dtype=np.int32) * np.int32(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, pa.array(features.ravel()))], names=["doc_id", "features"])

    return stored(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measure, "doc_id long, features array<float>"), "text-features")


def _matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    features = features.combine_chunks() if isinstance(features, pa.ChunkedArray) else features
    return features.flatten().to_numpy().reshape(-1, FEATURES).astype(float)


def learn_ranker(measured: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Ranker:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of the id, and set the cut by all labelled ones.

    ``measured`` comes from ``measure_documents``.  Null labels and ids are left out; a document that is labelled or
    stored more than once counts once for each pair of its rows and labels.
    """
    labelled = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("label")).dropna()
    labelled = stored(measured.join(labelled, "doc_id"), "labelled-features")
    found = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("features", "label").toArrow()
    features = _matrix(found.column("features"))
    order = np.lexsort(features.T)  # the same pairs whatever order the rows arrive in
    ranker = fit_ranker(features[order], found.column("label").to_numpy()[order])
    weights = ranker.weights
    if not weights.any():
        return ranker

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_matrix(batch.column(0)) @ weights), batch.column(1)], names=["raw", "label"])

    scores = stored(labelled.select("features", "label").mapInArrow(weigh, "raw double, label int"), "labelled-scores")
    total, bad = scores.agg(F.count("*"), F.count_if(F.col("label") == 0)).first()
    place = (total - 1) * bad / total
    below, above = value_at(scores, int(place)), value_at(scores, min(int(place) + 1, total - 1))
    return Ranker(weights, below + (above - below) * (place - int(place)))


def score_documents(measured: DataFrame, ranker: Ranker) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` of every measured row."""
    shared = measured.sparkSession.sparkContext.broadcast(ranker)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(_matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))],
                                             names=["doc_id", "score", "predicted"])

    return measured.select("doc_id", "features").mapInArrow(score, "doc_id long, score double, predicted int")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents, learned from the labels of four fifths of them; the rest is marked as held out."""
    documents, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    measured = measure_documents(documents)
    scores = score_documents(measured, learn_ranker(measured, labels.where(~held_out)))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
