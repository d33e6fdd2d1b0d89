"""The similarity join against a comparison of all pairs of small made-up documents."""

from __future__ import annotations

import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from plumeline.llm import jaccard_join
from plumeline.llm.jaccard_join import Threshold, light_limit, signature, similar_documents
from plumeline.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node long, n long, id string"


def as_set(text, words):
    w = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} - {()}


def brute_force(rows, words, percent):
    sets = [as_set(t, words) for _, t in rows]
    root = list(range(len(rows)))
    links = [0] * len(rows)
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    return sorted((d, len(s), min(rows[k][0] for k in range(len(rows)) if root[k] == r), n) for (d, _), s, r, n in zip(rows, sets, root, links))


def made_up_rows(seed):
    """Invented texts: families of near copies of many sizes, exact copies, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(4000)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "Two words here", "two  words\there"]
    for size in (4, 6, 9, 11, 12, 14, 20, 21, 23, 30, 45, 70, 120, 300, 900):
        for _ in range(2):
            base = [rng.choice(vocabulary) for _ in range(size)]
            texts.append(" ".join(base))
            for _ in range(5):
                w = list(base)
                for _ in range(rng.randint(0, max(1, size // 35))):
                    at = rng.randrange(len(w))
                    w[at : at + rng.randint(0, 1)] = [rng.choice(vocabulary)] * rng.randint(0, 1)
                if rng.random() < 0.5:
                    w = w[: len(w) - rng.randint(0, max(1, size // 12))]
                texts.append(" ".join(w))
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("words", "percent", "slices"), [(3, 90, False), (5, 80, False), (3, 90, True)])
def test_matches_all_pairs(spark, monkeypatch, words, percent, slices):
    if slices:  # every cluster is compared in pairs of slices
        monkeypatch.setattr(jaccard_join, "SLICE_SETS", 3)
        monkeypatch.setattr(jaccard_join, "SLICE_SHINGLES", 500)
    rows = made_up_rows(words)
    df = spark.createDataFrame([(d, t, None, "s", 1, 5, 6, "x") for d, t in rows], SCHEMA).repartition(3)
    got = similar_documents(df, words=words, percent=percent)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, words, percent)


def test_linked_sets_share_a_list():
    rng = np.random.default_rng(5)
    for percent in (80, 90):
        t = Threshold(percent)
        for n in [*range(1, 80), 150, 400, 1500]:
            for _ in range(6):
                a = rng.integers(1, 2**63, n).astype(np.uint64)
                lost = rng.integers(0, max(1, n - -(-percent * n // 100)) + 1)
                gained = rng.integers(0, t.largest_partner(n) - n + 1)
                b = np.r_[a[lost:], rng.integers(1, 2**63, gained).astype(np.uint64)]
                if len(b) and t.linked(n - lost, n, len(b)):
                    groups = [(max(i, j), np.intersect1d(x, y).size) for i, x in signature(np.sort(a), percent) for j, y in signature(np.sort(b), percent)]
                    assert any(shared >= needed for needed, shared in groups)
    assert light_limit(90) >= 10


def test_repeated_rows_and_ids(spark):
    text = " ".join(map(str, range(40)))
    rows = [(7, text), (7, text), (7, "another text under this number"), (2, text + " more"), (None, text), (None, text + " other"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = similar_documents(df, words=3, percent=90).select("id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(7, 38, 2), (7, 38, 2), (7, 3, 7), (2, 39, 2), (None, 38, 2), (None, 39, 2), (None, 0, None)], key=str
    )


def test_stores_little_besides_the_texts(spark):
    """Texts that share nothing leave their sizes and bitmaps behind, not the lists they were posted to."""
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(2000)) for _ in range(60)]
    stored = lambda: sum(f.stat().st_size for f in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*.parquet"))
    df, before = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2), stored()
    assert similar_documents(df).where("id = component_id and n_links = 0").count() == 60
    assert stored() - before < sum(map(len, texts)) / 10


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_posts_of_a_batch_leave_in_parts():
    texts = [" ".join(f"w{i}x{j}" for j in range(900)) for i in range(1000)]  # made up; no two share a word
    texts += texts[:10]
    parts = list(jaccard_join._posts(5, 80)(iter([pa.record_batch({"text": texts})])))
    most = max(len(k) for part in parts for k in part["keys"])
    assert len(parts) > 1 and all(len(part["keys"].flatten()) < jaccard_join.POSTS_TOGETHER + 2 * most for part in parts)
    got = [(part, need, k) for b in parts for part, need, keys in zip(*(b[c].to_pylist() for c in ("part", "need", "keys"))) for k in keys]
    sets = [s for _, s in jaccard_join.shingle_sets(pa.array(texts[:1000]), 5)]
    want = [(part, need, k) for s in sets for part, (need, keys) in enumerate(signature(s, 80)) for k in keys.view(np.int64).tolist()]
    assert got == want
