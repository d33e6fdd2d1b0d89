"""Clusters and codes of small made-up vectors against plain Python integers."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from plumeline.llm.sphere_clusters import clustered, loosening, reassigned
from plumeline.llm.vector_codes import codebooks_digest, compressed

DIMS = 8


def _rows(n=700):
    """Vectors around five centres, with copies, ties, and rows that take no part."""
    rng = np.random.default_rng(11)
    v = (rng.normal(size=(5, DIMS))[rng.integers(0, 5, n)] + rng.normal(scale=0.2, size=(n, DIMS))).astype(np.float32)
    v[100:300] = v[100]
    rows = [(i * 3, x.tolist(), i % 4 or None) for i, x in enumerate(v)]
    bad = [None, [], [1.0] * (DIMS - 1), [float("nan")] * DIMS, [float("inf")] * DIMS, [None] * DIMS, [1e30] * DIMS]
    return rows + rows[:5] + [(5000 + i, x, 1) for i, x in enumerate(bad)]


def _whole(rows, dims=DIMS):
    fits = lambda x: x and len(x) == dims and all(c is not None and abs(c) < 60_000 for c in x)
    return [(i, np.floor(np.array(x) * 1024).astype(int).tolist(), label) for i, x, label in rows if fits(x)]


def _frame(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    return df.selectExpr("*", "1 as cluster", "2 as code", "3 as id", "4 as vector").repartition(5)  # other columns don't clash


def _nearest(x, entries):
    return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(entries))


def _means(groups, entries):
    return [[sum(c) // len(c) for c in zip(*groups[k])] if k in groups else e for k, e in enumerate(entries)]


def _text_digest(numbers):
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


@pytest.mark.parametrize("k", [1, 6])
def test_clusters_equal_comparing_everything(spark, k):
    rows = _rows()
    kept = _whole(rows)
    centroids = [x for _, _, x in sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), x, x) for i, x, _ in kept)[:k]]
    for _ in range(4):
        groups = {}
        for _, x, _ in kept:
            groups.setdefault(_nearest(x, centroids)[1], []).append(x)
        centroids = _means(groups, centroids)
    want = [(i, *_nearest(x, centroids)) for i, x, _ in kept]
    spread = {c: sum(d for _, d, e in want if e == c) for c in range(k)}
    got = clustered(_frame(spark, rows), k=k, rounds=4, dims=DIMS).collect()
    assert sorted(tuple(r) for r in got) == sorted((i, c, d, spread[c], sum(spread.values()), _text_digest(centroids[c])) for i, d, c in want)


def test_few_or_no_vectors_to_cluster(spark):
    df = _frame(spark, [(1, [0.5] * DIMS, 1), (2, None, 1), (None, [-0.5] * DIMS, 1)])
    assert sorted((r.id or 0, r.distance) for r in clustered(df, dims=DIMS).collect()) == [(0, 0), (1, 0)]
    assert clustered(df.limit(0), dims=DIMS).count() == 0


def test_spheres_loosen_bounds_safely_and_by_less_than_the_longest_move():
    rng = np.random.default_rng(2)
    for _ in range(200):
        old = rng.normal(size=(4, 3)) * 5
        new = old + rng.normal(size=(4, 3)) * rng.choice([0.01, 1, 6])
        radius = rng.uniform(0, 4, 4)
        loose = loosening(old, new, radius)
        inside = rng.normal(size=(4, 300, 3))
        inside = old[:, None] + inside / np.linalg.norm(inside, axis=2, keepdims=True) * radius[:, None, None]
        for i in range(4):
            gain = np.linalg.norm(inside[i][:, None] - old, axis=2) - np.linalg.norm(inside[i][:, None] - new, axis=2)
            assert np.delete(gain, i, axis=1).max() <= loose[i] + 1e-9
            assert loose[i] <= np.linalg.norm(new - old, axis=1).max() * 1.001
    sideways = loosening(np.array([[0.0, 0], [10, 0]]), np.array([[0.0, 0], [10, 3]]), np.array([1.0, 1.0]))
    assert sideways[0] < 1  # the full move is 3


def test_vectors_well_inside_their_cluster_are_not_compared_again():
    rng = np.random.default_rng(4)
    centroids = np.array([[0, 0], [4000, 0], [0, 4000]])
    v = np.repeat(centroids, 100, axis=0) + rng.integers(-300, 300, (300, 2))
    cluster, _, lower, ambiguous = reassigned(v, np.full(300, -1), np.zeros(300), centroids)
    assert ambiguous.all()
    again, _, _, ambiguous = reassigned(v, cluster, lower, centroids + 5)
    assert not ambiguous.any() and (again == cluster).all()


@pytest.mark.parametrize("entries", [7, 256])
def test_codes_equal_comparing_everything(spark, entries):
    rows, width = _rows(), DIMS // 4
    kept = _whole(rows)
    first = [x for _, x, _ in sorted(kept)[:entries]]
    books, codes = [], []
    for p in range(4):
        cut = [x[p * width : (p + 1) * width] for _, x, _ in kept]
        book = [x[p * width : (p + 1) * width] for x in first]
        for _ in range(3):
            groups = {}
            for x in cut:
                groups.setdefault(_nearest(x, book)[1], []).append(x)
            book = _means(groups, book)
        books.append(book)
        codes.append([_nearest(x, book) for x in cut])
    want = [(i, bytes(c[n][1] for c in codes).hex(), sum(c[n][0] for c in codes), label) for n, (i, _, label) in enumerate(kept)]
    per_label = {label: sum(e for _, _, e, other in want if other == label) for *_, label in want}
    got, found = compressed(_frame(spark, rows), entries=entries, rounds=3, dims=DIMS)
    got = [(r.id, r.code.hex(), r.error, r.label, r.label_error) for r in got.collect()]
    assert sorted(got, key=str) == sorted(((*w, per_label[w[3]]) for w in want), key=str)
    assert codebooks_digest(found) == _text_digest(c for book in books for entry in book for c in entry)


def test_large_components_stay_exact(spark):
    rows = [(i, [60_000.0 * (-1) ** i + i] * DIMS, None) for i in range(6)]
    got, _ = compressed(_frame(spark, rows), entries=2, rounds=1, dims=DIMS)
    assert {r.id: r.error for r in got.collect()} == {i: DIMS * (1024 * (i - 2 - i % 2)) ** 2 for i in range(6)}


def test_no_vectors_to_code(spark):
    got, books = compressed(_frame(spark, [(1, None, 1)]), dims=DIMS)
    assert got.count() == 0 and books.shape == (4, 0, 2)
