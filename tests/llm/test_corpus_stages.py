"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, _row int"


@pytest.fixture
def documents(spark, tmp_path):
    def stored(texts):
        rows = [(i, t, "en", source, len(t or ""), "x", 1) for i, t, source in texts]
        path = str(tmp_path / "documents.parquet")
        spark.createDataFrame(rows, SCHEMA).repartition(2).write.parquet(path)
        return spark.read.parquet(path)

    return stored


def _left(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_row_of_each_near_duplicate_group_stays(spark, documents):
    text = " ".join(f"w{i}" for i in range(90))
    unique = " ".join(f"u{i}" for i in range(30))
    rows = [(4, text, "a"), (2, text + " more", "a"), (9, text, "b"), (9, unique, "a"), (7, "too short", "a"), (7, "too short", "a"), (5, None, "a"), (6, "", "a"), (6, "", "a")]
    got = corpus_pipeline.near_duplicates(spark, documents(rows), "")
    assert _left(got) == sorted([(2, text + " more"), (9, unique), (7, "too short"), (5, None), (6, ""), (6, "")], key=str)


def test_shared_lines_go_and_lengths_follow(spark, documents):
    rows = [(i, f"Subscribe to our newsletter today\nstory {i} of this site", f"site{i}") for i in range(30)]
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.line_dedup(spark, documents(rows), "").collect()}
    assert len(got) == 30 and all(got[i] == (f"story {i} of this site", len(f"story {i} of this site")) for i in range(1, 30))


def test_repeated_passages_go(spark, documents):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, f"first {passage} end", "a"), (2, f"second {passage} stop", "a"), (3, None, "a")]
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.repeated_passages(spark, documents(rows), "").collect()}
    assert got[1][0] == rows[0][1] and got[2][0].split() == ["second", "stop"] and got[2][1] == len(got[2][0]) and len(got) == 3
