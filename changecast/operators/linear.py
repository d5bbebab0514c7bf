"""Linear classifiers fitted by Newton's method, all models of a search at once.

Rows are packed into blocks of numbers once.  Each pass over the blocks gives
loss, gradient and curvature of every model that is still moving, summed over
the tasks, and the driver takes one step per model.  A search over parameters
and folds therefore needs about as many passes as its slowest fit has steps.
All models see the rows in one common scale, so that their margins and
curvatures come from the same few matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

BLOCK_ROWS = 8_192
# Rows whose products fit into a core's cache.
CHUNK_ROWS = 1_024
ROWS_PER_TASK = 50_000
# Scores that one task sorts at once.
SCORES_PER_RANGE = 200_000
MAX_STEPS = 100
# A fit ends once a step can lower the mean loss by no more than this.
TOLERANCE = {"logistic": 1e-12, "svm": 1e-9}
# Half widths of the rounded corner of the hinge loss, each fit starting from the one before.
HINGE_CORNERS = (1.0, 0.3, 0.1, 0.03, 0.01)
# Shorter steps tried in the same pass as a whole one, which may go too far.
SHORTER = {"logistic": (0.25,), "svm": (0.5, 0.25, 0.1, 0.03, 0.01)}


@dataclass(frozen=True)
class LinearTask:
    """One model to fit: its strength of regularisation, its scaler, and the fold that it must not see."""

    reg: float
    mean: tuple[float, ...]
    scale: tuple[float, ...]
    without_fold: int = -1


def packed(rows: DataFrame, features: Sequence[str], n_rows: int) -> DataFrame:
    """Blocks of ``features``, ``y`` and ``fold`` (0 if absent) as the bytes of one table of doubles each."""
    columns = [*features, "y", *(["fold"] if "fold" in rows.columns else [])]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.column_stack([column.to_numpy(zero_copy_only=False).astype(float) for column in batch.columns])
            if len(columns) == len(features) + 1:
                table = np.column_stack([table, np.zeros(len(table))])
            parts = [table[i:i + BLOCK_ROWS].tobytes() for i in range(0, len(table), BLOCK_ROWS)]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], ["block"])

    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(1, min(n_rows // BLOCK_ROWS, cores), n_rows // ROWS_PER_TASK)
    return rows.select(*columns).coalesce(n_tasks).mapInArrow(pack, "block binary")


def _unpacked(block: bytes, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    table = np.frombuffer(bytes(block)).reshape(-1, width + 2)
    return table[:, :width], table[:, width] == 1, table[:, width + 1]


def _loss(margin: np.ndarray, kind: str, corner: np.ndarray) -> np.ndarray:
    """Loss of signed margins, one column per model."""
    if kind == "logistic":
        return np.maximum(-margin, 0) + np.log(1 + np.exp(-np.abs(margin)))
    short = np.clip(1 + corner - margin, 0, 2 * corner)
    return short ** 2 / (4 * corner) + np.maximum(1 - corner - margin, 0)


def _slopes(margin: np.ndarray, kind: str, corner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivative of the loss."""
    if kind == "logistic":
        small = np.exp(-np.abs(margin))
        wrong = np.where(margin > 0, small, 1) / (1 + small)
        return -wrong, wrong * (1 - wrong)
    short = 1 + corner - margin
    return -np.clip(short / (2 * corner), 0, 1), ((short > 0) & (short < 2 * corner)) / (2 * corner)


def _sums(blocks: RDD, common: LinearTask, folds: np.ndarray, points: np.ndarray, steps: np.ndarray, kind: str, corners: np.ndarray) -> np.ndarray:
    """Per model the summed loss at its point, the losses after shorter steps, and gradient and curvature at the point."""
    n_models, size = points.shape
    shorter = SHORTER[kind]

    def part(rows) -> Iterator[np.ndarray]:
        losses, slopes, bends = np.zeros((1 + len(shorter), n_models)), np.zeros((n_models, size)), np.zeros((n_models, size * size))
        for row in rows:
            x, positive, fold = _unpacked(row.block, size - 1)
            for i in range(0, len(x), CHUNK_ROWS):
                chunk = slice(i, i + CHUNK_ROWS)
                z = np.column_stack([(x[chunk] - np.array(common.mean)) / np.array(common.scale), np.ones(len(x[chunk]))])
                sign, seen = np.where(positive[chunk], 1.0, -1.0)[:, None], fold[chunk, None] != folds
                margin, moved = sign * (z @ points.T), sign * (z @ steps.T)
                losses += [(_loss(margin - (1 - part) * moved, kind, corners) * seen).sum(0) for part in (1.0, *shorter)]
                slope, bend = _slopes(margin, kind, corners)
                slopes += (sign * slope * seen).T @ z
                bends += (bend * seen).T @ (z[:, :, None] * z[:, None, :]).reshape(len(z), -1)
        yield np.column_stack([losses.T, slopes, bends])

    return blocks.mapPartitions(part).treeReduce(np.add)


def _descend(blocks: RDD, tasks: Sequence[LinearTask], counts: np.ndarray, kind: str) -> np.ndarray:
    """Newton steps for all tasks side by side, shortened where the loss would not fall; the intercept is not regularised.

    The weights found belong to rows in the scale of the first task.
    """
    common, size = tasks[0], len(tasks[0].mean) + 1
    ridges = np.array([[*(task.reg * (np.array(task.scale) / np.array(common.scale)) ** 2), 0.0] for task in tasks])
    folds, corners = np.array([task.without_fold for task in tasks]), np.array(HINGE_CORNERS if kind == "svm" else (1.0,))
    best, step = np.zeros((len(tasks), size)), np.zeros((len(tasks), size))
    value, promised, corner = np.full(len(tasks), np.inf), np.zeros(len(tasks)), np.zeros(len(tasks), dtype=int)
    shorter = np.array(SHORTER[kind])
    moving = np.arange(len(tasks))
    for _ in range(MAX_STEPS * len(corners)):
        sums = _sums(blocks, common, folds[moving], best[moving] + step[moving], step[moving], kind, corners[corner[moving]])
        for i, found in zip(moving, sums / counts[moving, None]):
            point, ridge = best[i] + step[i], ridges[i]
            now = found[0] + 0.5 * (ridge * point) @ point
            if now > value[i] - 1e-4 * promised[i]:
                tried = best[i] + shorter[:, None] * step[i]
                length = shorter[np.argmin(found[1:1 + len(shorter)] + 0.5 * (tried ** 2) @ ridge)]
                step[i], promised[i] = step[i] * length, promised[i] * length
            else:
                slope, bend = np.split(found[1 + len(shorter):], [size])
                slope, bend = slope + ridge * point, bend.reshape(size, size) + np.diag(ridge + 1e-10)
                best[i], value[i], step[i] = point, now, -np.linalg.solve(bend, slope)
                promised[i] = -slope @ step[i]
            if promised[i] <= TOLERANCE[kind]:
                corner[i], value[i], promised[i], step[i] = corner[i] + 1, np.inf, 0.0, 0.0
        moving = np.flatnonzero(corner < len(corners))
        if not len(moving):
            break
    return best


def fit_linear(blocks: DataFrame, tasks: Sequence[LinearTask], kind: str, class_counts: dict[tuple[int, int], int]) -> list[tuple[list[float], float]]:
    """Coefficients (of scaled features) and intercept of each task's logistic regression or hinge-loss classifier.

    ``blocks`` comes from ``packed`` and should be persisted; ``class_counts`` has the rows per fold and label.  The loss
    is the mean over the rows seen plus ``reg / 2`` times the squared length of the coefficients.
    """
    seen = [{y: sum(n for (fold, label), n in class_counts.items() if fold != task.without_fold and (label == 1) == y) for y in (True, False)}
            for task in tasks]
    if any(not sum(n.values()) for n in seen):
        raise ValueError("a model needs rows to be fitted to")
    # with one class only, every row gets its label
    fits = [([0.0] * len(task.mean), (np.inf if kind == "logistic" else 1.0) * (1 if n[True] else -1)) for task, n in zip(tasks, seen)]
    several = [i for i, n in enumerate(seen) if all(n.values())]
    if several:
        common = tasks[several[0]]
        weights = _descend(blocks.rdd, [tasks[i] for i in several], np.array([float(sum(seen[i].values())) for i in several]), kind)
        for i, row in zip(several, weights):
            slopes = row[:-1] / np.array(common.scale)
            shift = slopes @ (np.array(tasks[i].mean) - np.array(common.mean))
            fits[i] = [float(w) for w in slopes * np.array(tasks[i].scale)], float(row[-1] + shift)
    return fits


def held_out_aucs(blocks: DataFrame, tasks: Sequence[LinearTask], fits: Sequence[tuple[list[float], float]], kind: str, n_rows: int) -> dict[int, float]:
    """Exact AUC of each task on the fold that it did not see, ties counting half; a task without both classes there has none.

    Scores are dealt into ranges, equal ones always into the same, and each range is sorted by itself.
    """
    def scored(rows) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        tables = [_unpacked(row.block, len(tasks[0].mean)) for row in rows]
        for i, (task, (coefficients, intercept)) in enumerate(zip(tasks, fits)):
            held = [(x[fold == task.without_fold], positive[fold == task.without_fold]) for x, positive, fold in tables]
            if sum(len(x) for x, _ in held):
                x, positive = (np.concatenate(parts) for parts in zip(*held))
                margin = ((x - np.array(task.mean)) / np.array(task.scale)) @ np.array(coefficients) + intercept
                yield i, np.exp(-np.logaddexp(0, -margin)) if kind == "logistic" else margin, positive

    def places(rows) -> Iterator[np.ndarray]:
        found = np.zeros((len(tasks), n_ranges))
        for i, score, _ in scored(rows):
            found[i] = len(score) * np.array([1.0, *np.quantile(score, np.arange(1, n_ranges) / n_ranges)])
        yield found

    def dealt(rows) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        for i, score, positive in scored(rows):
            values, place = np.unique(score, return_inverse=True)
            counted = np.column_stack([values, np.bincount(place, positive), np.bincount(place, ~positive)])
            for k, piece in enumerate(np.split(counted, np.searchsorted(values, edges[i]))):
                if len(piece):
                    yield (i, k), piece

    def ranked(pieces) -> tuple[float, float, float]:
        table = np.concatenate(list(pieces))
        _, place = np.unique(table[:, 0], return_inverse=True)
        pos, neg = np.bincount(place, table[:, 1]), np.bincount(place, table[:, 2])
        return float(pos @ (np.cumsum(neg) - neg / 2)), float(pos.sum()), float(neg.sum())

    parts, n_ranges = blocks.rdd, 1 + n_rows // SCORES_PER_RANGE
    edges = np.zeros((len(tasks), 0))
    if n_ranges > 1:  # they only balance the ranges, so the mean of the parts' own quantiles will do
        sums = parts.mapPartitions(places).treeReduce(np.add)
        edges = np.sort(sums[:, 1:] / np.maximum(sums[:, :1], 1), axis=1)
    ranges = sorted(parts.mapPartitions(dealt).groupByKey(min(len(tasks) * n_ranges, max(parts.getNumPartitions(), 8))).mapValues(ranked).collect())
    won, n_pos, n_neg = (np.zeros(len(tasks)) for _ in range(3))
    for (i, _), (credit, pos, neg) in ranges:
        won[i], n_pos[i], n_neg[i] = won[i] + credit + pos * n_neg[i], n_pos[i] + pos, n_neg[i] + neg
    return {i: float(won[i] / (n_pos[i] * n_neg[i])) for i in range(len(tasks)) if n_pos[i] and n_neg[i]}


def persisted(rows: DataFrame, features: Sequence[str], n_rows: int) -> DataFrame:
    return packed(rows, features, n_rows).persist(StorageLevel.MEMORY_AND_DISK)
