"""Splitting host names into words, against every possible split, and learning from labelled hosts."""

from __future__ import annotations

import itertools
import math
import random

from plumeline.llm.url_filter import judge_urls, split_names

LONG = "".join(chr(97 + i * 7 % 26) for i in range(40))
COUNTS = {"a": 9, "ab": 30, "bab": 4, "ba": 12, "abba": 2, "casino": 50, "garden": 80, LONG: 3, LONG[:30]: 2, LONG[:26]: 5}


def _cost(words):
    total = sum(COUNTS.values())
    return sum(math.log(COUNTS[w] / total) if w in COUNTS else -14.0 - 2.3 * len(w) for w in words)


def test_splits_equal_the_best_of_all(spark):
    rng = random.Random(8)
    names = {"".join(rng.choice("aabbc") for _ in range(rng.randint(1, 11))) for _ in range(60)}
    counts = spark.createDataFrame(list(COUNTS.items()), "word string, n long")
    found = {r.name: r.words for r in split_names(spark.createDataFrame([(n,) for n in names], "name string"), counts).collect()}
    assert found.keys() == names
    for name, words in found.items():
        cuts = itertools.product([0, 1], repeat=len(name) - 1)
        splits = ("".join(c + " " * cut for c, cut in zip(name, (*cut_here, 0))).split() for cut_here in cuts)
        assert "".join(words) == name and math.isclose(_cost(words), max(map(_cost, splits)))


def test_names_and_words_of_any_length(spark):
    names = ["casinogarden" * 500, "garden" + LONG + "casino", LONG[:30] + "garden", LONG[:29]]
    counts = spark.createDataFrame(list(COUNTS.items()), "word string, n long")
    found = {r.name: r.words for r in split_names(spark.createDataFrame([(n,) for n in names], "name string"), counts).collect()}
    assert found[names[0]] == ["casino", "garden"] * 500
    assert found[names[1]] == ["garden", LONG, "casino"] and found[names[2]] == [LONG[:30], "garden"]
    assert "".join(found[names[3]]) == names[3]


def test_labelled_hosts_teach_the_model(spark):
    hosts = [f"{a}{b}.org" for a in ("red", "blue") for b in ("tree", "house", "river", "stone")]
    urls = spark.createDataFrame([(i, f"http://{h}/", "kept", "kept") for i, h in enumerate([*hosts, "redbridge.org", "bluebridge.org", "casino" * 20 + ".org"])],
                                 "page_id long, url string, path_words string, _path_words string")
    counts = spark.createDataFrame([(w, 1000) for w in ("red", "blue", "tree", "house", "river", "stone", "bridge", "casino")], "word string, n long")
    plain = {r.page_id: r.verdict for r in judge_urls(urls, counts, {}).collect()}
    assert plain == {i: "block" if i == 10 else "allow" for i in range(11)}
    labelled = spark.createDataFrame([(h, h.startswith("red")) for h in hosts], "host string, blocked boolean")
    taught = judge_urls(urls, counts, {}, labelled=labelled.union(labelled))
    rows = {r.page_id: r for r in taught.collect()}
    assert (rows[8].verdict, rows[9].verdict) == ("block", "allow")
    assert {(r.path_words, r["_path_words"]) for r in rows.values()} == {("kept", "kept")} and len(taught.columns) == 9
