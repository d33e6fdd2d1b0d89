"""Cutting repeated passages and shared lines, against plain Python over small made-up documents."""

from __future__ import annotations

import random
import re

import pytest

from plumeline.llm import repeated_passages
from plumeline.llm.boilerplate_lines import drop_shared_lines
from plumeline.llm.repeated_passages import cut_repeated_passages

SPACE = "[ \t-\r]+"


def split(text):
    return [w for w in re.split(SPACE, text or "") if w]


def brute_force(rows, window):
    owner = {}
    for d, t in rows:
        w = split(t)
        for i in range(len(w) - window + 1):
            k = tuple(w[i : i + window])
            owner[k] = min(owner.get(k, d), d)
    out = []
    for d, t in rows:
        w = split(t)
        gone = set()
        for i in range(len(w) - window + 1):
            if owner[tuple(w[i : i + window])] < d:
                gone.update(range(i, i + window))
        out.append((d, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out)


def made_up(seed, window):
    rng = random.Random(seed)
    fresh = lambda n: [f"é{rng.randrange(10**6)}" for _ in range(n)]
    passages = [fresh(window + k) for k in (-1, 0, 1, 5, 30, 150)]
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "a"), (5, "x " * 400), (6, "x " * 300)]
    for i in range(60):
        w = []
        for _ in range(rng.randint(1, 4)):
            w += fresh(rng.randint(0, 40)) + rng.choice(passages)
        rows.append((100 - i, "".join(x + rng.choice([" ", "\n", "  ", "\t"]) for x in w)))
    rows.append((200, rows[-1][1]))
    return rows


@pytest.mark.parametrize(("window", "split_above"), [(50, 20_000), (50, 3), (12, 20_000)])
def test_passages_match_brute_force(spark, monkeypatch, window, split_above):
    monkeypatch.setattr(repeated_passages, "SPLIT_ABOVE", split_above)
    monkeypatch.setattr(repeated_passages, "TASK_STRINGS", 50)
    rows = made_up(window, window)
    df = spark.createDataFrame([(d, t, 9, "b") for d, t in rows], "doc_id long, text string, n_words int, bucket string")
    got = cut_repeated_passages(df.repartition(4), window=window)
    assert got.columns == ["doc_id", "text", "n_words", "bucket", "_n_words", "n_removed"]
    assert sorted((r[0], r[4], r[5], " ".join(split(r[1]))) for r in got.collect()) == brute_force(rows, window)


def test_passages_with_repeated_and_missing_ids(spark):
    text = " ".join(map(str, range(60)))
    df = spark.createDataFrame([(3, text), (3, text), (5, text), (None, text), (None, "of its own")], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_removed) for r in cut_repeated_passages(df).collect())
    assert got == [("3", 0), ("3", 0), ("5", 60), ("None", 0), ("None", 60)]
    assert cut_repeated_passages(df.limit(0)).count() == 0


def test_shared_lines(spark):
    note = "All rights reserved"  # made up, like all lines here
    rows = [(i, f"line {i}\n {note}\n\nonly on two {i // 2}", f"s{i % 7}") for i in range(20)]
    rows += [(30, None, "s1"), (31, "", "s1"), (32, note, None), (None, note, "s9"), (0, rows[0][1], "s0")]
    rows += [(40 + i, "six sites", f"s{i % 6}") for i in range(30)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = drop_shared_lines(df, min_sites=7).collect()
    assert sum(note in (r.text or "") for r in got) == 2  # both rows of document 0
    assert sum("six sites" in (r.text or "") for r in got) == 30
    by_id = {r.doc_id: r for r in got}
    assert (by_id[5].text, by_id[5].n_lines, by_id[5].n_removed) == ("line 5\n\nonly on two 2", 4, 1)
    assert (by_id[30].text, by_id[31].text, by_id[32].text, by_id[None].text) == (None, "", "", "")
    assert drop_shared_lines(df.limit(0)).count() == 0
