"""The toxicity classifier on held-out made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from plumeline.llm.toxicity import fit_classifier, language_threshold, toxicity_score

#: Made-up stand-ins for insults: one plain word, one stem with many endings.
MARKERS = {"en": lambda r: "blarg", "xx": lambda r: "grumf" + r.choice("aeiou") + r.choice("klmnp")}


def made_up(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        lang, toxic = rng.choice(["en", "xx"]), int(rng.random() < 0.3)
        words = [rng.choice("bdfgk") + rng.choice("aeiou") + rng.choice("lmnrst") + rng.choice("aeiou") for _ in range(rng.randint(5, 200))]
        for _ in range(rng.randint(2, 4) * toxic):
            words.insert(rng.randrange(len(words)), MARKERS[lang](rng))
        yield i, " ".join(words), lang, toxic


def test_held_out_accuracy(spark):
    schema = "doc_id long, text string, lang string, label int"
    train = spark.createDataFrame([*made_up(900, 1), (-1, None, None, 0), (-2, "x", "en", None)], schema)
    model = fit_classifier(train)
    test = spark.createDataFrame([*made_up(400, 2), (1000, None, None, 0), (1001, "", "zz", 0), (1002, "ba " * 200_000, "en", 0)], schema)
    rows = test.select("label", toxicity_score(F.col("text"), model).alias("s"), language_threshold(F.col("lang"), model).alias("cut")).collect()
    assert len(rows) == 403 and all(0 <= r.s <= 1 for r in rows)
    assert sum((r.s >= r.cut) == r.label for r in rows) / len(rows) > 0.97
    assert set(model.by_language) == {"en", "xx"}


def test_without_labels(spark):
    model = fit_classifier(spark.createDataFrame([], "text string, lang string, label int"))
    assert 0 <= spark.range(1).select(toxicity_score(F.lit("word"), model)).first()[0] <= 1
