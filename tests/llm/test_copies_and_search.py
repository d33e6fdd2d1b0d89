"""Exact copies and nearest vectors against plain Python over small made-up tables."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumeline.llm.exact_copies import distinct_texts, exact_copies
from plumeline.llm.pivot_search import nearest_vectors


def test_exact_copies(spark, tmp_path):
    rows = [(5, "a b"), (3, "ab"), (9, "a  b"), (2, "a\nb "), (7, None), (8, ""), (1, " \t"), (4, "é x"), (6, "éx"), (6, "éx"), (None, "éx"), (10, "long " * 5000)]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit(1)).repartition(3).write.parquet(path)
    got = sorted(((r.id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_copies(spark, path).collect()), key=str)
    squeeze = lambda t: re.sub("[\x20\x09-\x0d]", "", t or "")
    want = []
    for d, t in rows:
        group = [(-len(u or ""), e is None, e or 0, e) for e, u in rows if squeeze(u) == squeeze(t)]
        want.append((d, min(group)[3], len(group), hashlib.sha256(squeeze(t).encode()).hexdigest()))
    assert [(*g[:3], g[4]) for g in got] == sorted(want, key=lambda w: str((*w[:3], [g for g in got if g[0] == w[0]][0][3], w[3])))
    assert sum(g[3] for g in got) == len({w[3] for w in want})


def test_state_takes_only_new_files(spark, tmp_path):
    path, state = str(tmp_path / "docs.parquet"), str(tmp_path / "state")
    for ids in ((1, 2), (2, 3)):
        spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").write.mode("append").parquet(path)
        found = {r.keep.id: r.n for r in distinct_texts(spark, path, state_folder=state).collect()}
    assert found == {1: 1, 2: 2, 3: 1}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    v = centres[rng.integers(0, 12, 3000)] + rng.normal(scale=0.5, size=(3000, 16))
    v[100:140] = v[100]
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0]), rows[0]]  # take no part
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_vectors(df, F.col("id") % 20 == 0, reranked=400).collect()
    found = {}
    for r in got:
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 3000, 20)) and all(sorted(f) == list(range(1, 21)) for f in found.values())
    hits = 0
    for i, f in found.items():
        s = v @ v[i]
        s[i] = -np.inf
        hits += len({x for x, _ in f.values()} & set(np.lexsort((np.arange(3000), -s))[:20]))
        assert all(abs(s[x] - y) < 1e-9 for x, y in f.values())
    assert hits / (20 * len(found)) >= 0.9
    assert nearest_vectors(df.limit(0), F.col("id") % 20 == 0).count() == 0


def _recall(df, v, ids, k=20):
    """Share of the right ids found, and what was found, for every twentieth id."""
    found, hits = {}, 0
    for r in nearest_vectors(df, F.col("id") % 20 == 0, k=k).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    for i, f in found.items():
        s = (v * v[i]).sum(axis=1)
        s[i] = -np.inf
        hits += len({x for _, x in f} & set(np.lexsort((ids, -s))[:k].tolist()))
    return hits / (k * len(found)), {i: [x for _, x in sorted(f)] for i, f in found.items()}


@pytest.mark.parametrize("grouped", [0, 800])
def test_nearest_of_evenly_spread_vectors(spark, grouped):
    """A full shard of vectors without clusters, or with one dense group."""
    v = np.random.default_rng(5).normal(size=(8100, 64))
    v[:grouped] = v[0] + v[:grouped] / 10
    v /= np.linalg.norm(v, axis=1)[:, None]
    df = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    assert _recall(df, v, np.arange(len(v)))[0] >= 0.9


def test_nearest_among_many_copies(spark):
    """A third of all rows hold one vector: the smallest ids win, and other vectors keep their neighbours."""
    v = np.random.default_rng(6).normal(size=(6000, 64))
    v /= np.linalg.norm(v, axis=1)[:, None]
    v[1::3] = v[1]
    df = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    recall, found = _recall(df, v, np.arange(len(v)))
    assert recall >= 0.9 and len(found) == 300
    assert found[40] == [i for i in range(1, 67, 3) if i != 40][:20] and found[5980] == list(range(1, 61, 3))
