"""Licence names and notices in made-up texts, against a search that compares every block with every notice."""

from __future__ import annotations

import random
import re

from plumeline.llm.license_notices import NAMES, NOTICES, license_notices

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _expected(text, percent):
    words = WORD.findall(_lower(text))
    names = [(label, i) for name, label in NAMES.items() for i in range(len(words)) if words[i : i + len(name.split())] == name.split()]
    step = max(len(n.split()) for texts in NOTICES.values() for n in texts)
    notices = set()
    for label, texts in NOTICES.items():
        for notice in map(set, map(str.split, texts)):
            for a in range(0, max(1, len(words)), step):
                shared = len(notice & set(words[a : a + 2 * step]))
                if 100 * shared >= percent * len(notice):
                    notices.add((label, a, shared / len(notice)))
    return len(words), sorted(names), notices


def test_every_name_and_notice_is_found(spark):
    rng, filler = random.Random(8), "the of mit license under a public cc by software is free und Lizenz für été 2 0 İ".split()
    texts = [None, "", " .,", "CC-BY", "cc by cc by", "the MIT", "license apache", "Apache License", "MIT\nLicense, mit license"]
    for _ in range(150):
        words = [rng.choice(filler) for _ in range(rng.choice([3, 40, 400]))]
        for _ in range(rng.randint(0, 2)):
            notice = rng.choice([n for group in NOTICES.values() for n in group]).split()
            notice[rng.randrange(len(notice))] = rng.choice(filler)
            at = rng.randrange(len(words))
            words[at:at] = notice
        texts.append("".join(rng.choice([w, w.title()]) + rng.choice([" ", ", ", "\n"]) for w in words))
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, "mit license")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as n_words", "3 as names").repartition(3)
    for percent in (90, 70):
        got = [(r.id, r.n_words, sorted((n.label, n.word) for n in r.names), {(n.label, n.word, n.share) for n in r.notices}) for r in license_notices(df, percent=percent).collect()]
        assert sorted(got, key=str) == sorted(((i, *_expected(t, percent)) for i, t in rows), key=str)


def test_no_rows(spark):
    assert license_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
