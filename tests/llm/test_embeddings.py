"""The embedding operators against plain numpy readings; all vectors are made up for the tests."""

from __future__ import annotations

from decimal import Decimal, localcontext

import numpy as np
import pytest

from changecast.llm import embedding_duplicates, whitening
from changecast.llm.storage import stored

SCHEMA = "vec_id long, embedding array<float>, label int, cells string, x string"
ODD = [None, [0.0] * 6, [None, 1.0], [float("nan")] * 6, [float("inf"), 0.0], []]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Groups around a few directions, lone vectors, copies, short ones, repeated rows and null ids."""
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(5, 6))
    vectors = [(centres[i % 5] + draw.normal(size=6) * 0.2 * (i % 4)).astype(np.float32).tolist() for i in range(120)]
    vectors += [vectors[3]] * 9 + [vectors[7][:5]] + ODD
    rows = [(i, vector, i % 2, "a", None) for i, vector in enumerate(vectors)]
    return [*rows, rows[5], rows[5], (None, vectors[8], 0, None, None), (None, [9.0, 0.0, 0.0, 0.0, 0.0, -9.0], 0, None, None)]


@pytest.fixture(scope="module")
def table(spark, rows):
    return stored(spark.createDataFrame(rows, SCHEMA), "test-embeddings")


def usable(vector: list | None) -> bool:
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector)


def linked_by_all_pairs(rows: list[tuple]) -> list[tuple]:
    unit = np.zeros((len(rows), 6))
    for i, row in enumerate(rows):
        if usable(row[1]) and any(row[1]):
            unit[i, :len(row[1])] = row[1]
            unit[i] /= np.linalg.norm(unit[i])
    links = unit @ unit.T >= embedding_duplicates.SIMILARITY
    np.fill_diagonal(links, False)
    reach = links | np.eye(len(rows), dtype=bool)
    while not ((wider := reach @ reach) == reach).all():
        reach = wider
    found = []
    for i, row in enumerate(rows):
        least = min((rows[j][0] for j in np.flatnonzero(reach[i]) if rows[j][0] is not None), default=None)
        found.append((row[0], int(links[i].sum()), least, row[0] == least))
    return sorted(found, key=str)


def test_linked_vectors_equal_all_pairs(table, rows):
    assert sorted(map(tuple, embedding_duplicates.linked_vectors(table).collect()), key=str) == linked_by_all_pairs(rows)


def test_linked_vectors_across_small_blocks_and_cells(table, rows, monkeypatch):
    for name, value in {"CELL_VECTORS": 8, "BLOCK_VECTORS": 7, "SAMPLE_PER_CELL": 8}.items():
        monkeypatch.setattr(embedding_duplicates, name, value)
    assert sorted(map(tuple, embedding_duplicates.linked_vectors(table).collect()), key=str) == linked_by_all_pairs(rows)


def test_a_pair_found_in_two_cells_counts_once_and_few_are_missed(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "CELL_VECTORS", 40)
    draw = np.random.default_rng(6)
    unit = draw.normal(size=(1200, 32))
    near = unit[:600] + 0.42 * np.linalg.norm(unit[:600], axis=1, keepdims=True) * draw.normal(size=(600, 32)) / 32 ** 0.5
    rows = [(i, vector) for i, vector in enumerate(np.vstack([unit, near]).tolist())]
    table = stored(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "test-embeddings")
    found = {row.vec_id: row.n_links for row in embedding_duplicates.linked_vectors(table).collect()}
    vectors = np.vstack([unit, near])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert links.sum() > 600 and all(found[i] <= n for i, n in enumerate(links.tolist()))
    assert sum(found.values()) >= 0.99 * links.sum()


def test_embeddings_without_usable_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    odd = spark.createDataFrame([(i, vector, 0, None, None) for i, vector in enumerate(ODD)], SCHEMA)
    assert embedding_duplicates.linked_vectors(empty).count() == 0
    assert sorted(map(tuple, embedding_duplicates.linked_vectors(odd).collect())) == [(i, 0, i, True) for i in range(len(ODD))]
    assert whitening.whiten(empty).count() == 0


def test_whitened_values_equal_a_dense_decomposition(table, rows):
    kept = [(row[0], row[1] + [0.0] * (6 - len(row[1]))) for row in rows if usable(row[1])]
    x = np.floor(256 * np.array([vector for _, vector in kept])).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    white = np.abs((x - sums / n) @ axes / np.sqrt(values))
    want = sorted((str(row[0]), c + 1, n, int(((n * x[i] - sums) ** 2).sum()), round(white[i, c], 6), round(values[c] / values.sum(), 8))
                  for i, row in enumerate(kept) for c in range(4))
    found = whitening.whiten(table).collect()
    assert sorted((str(r.vec_id), r.component, r.n, int(r.deviation), round(abs(r.whitened), 6), round(r.explained, 8)) for r in found) == want
    assert max(row.identity_error for row in found) < 1e-9


def test_polynomial_roots_and_vectors_of_known_matrices(spark):
    assert whitening.characteristic_polynomial(spark, [[2, 0, 0], [0, 2, 0], [0, 0, 1]]) == [-4, 8, -5, 1]
    draw = np.random.default_rng(2)
    half = draw.integers(-5, 6, (3, 7))
    half[:, 4] = half[:, 2]  # two equal columns and few rows: several roots are zero
    matrix = (half.T @ half).tolist()
    with localcontext(prec=whitening.DIGITS):
        roots = whitening.largest_roots(whitening.characteristic_polynomial(spark, matrix), 7)
        assert np.allclose([float(root) for root in roots], np.linalg.eigvalsh(matrix)[::-1][:3]) and len(roots) == 3
        twice = whitening.null_vectors([[2, 0, 0], [0, 2, 0], [0, 0, 1]], [Decimal(2), Decimal(2), Decimal(1)])
        assert np.allclose((twice @ twice.T).astype(float), np.eye(3)) and np.allclose(twice[:2, 2].astype(float), 0)


def test_equal_vectors_have_no_components(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(same).count() == 0
