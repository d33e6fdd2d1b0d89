"""Judge URLs by rules and, where none fits, by the words in host and path.

Host names run words together. Each distinct name is split by the most likely sequence of words (unigram Viterbi),
with word counts from the corpus. A multinomial naive Bayes model over host and path words then decides. It learns
from labelled hosts, if there are any, and else from hosts that hold a word of a short block list, so words that keep
such company count against a URL as well.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from plumeline.llm.shared import fresh, written

#: Words that mark a host to be blocked.
BLOCK_WORDS = ("adult", "ads", "bet", "bets", "casino", "malware", "phishing", "pills", "poker", "porn", "sex", "spam", "viagra", "warez", "xxx")
#: Share of the corpus that each of them counts for when names are split, besides its own occurrences.
BLOCK_WORD_SHARE = 1e-4
#: Longer words are found by their first letters of this number, so names of any length have few stretches to look up.
STRETCH = 24


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path; both are empty without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict. A rule is a host, which includes its subdomains, and a path prefix."""
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        domain, slash, prefix = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + prefix)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def _likeliest_split(name: str, words: list[dict]) -> list[str]:
    """The split with the highest product of word probabilities; an unknown stretch costs more the longer it is."""
    best, known, longer = [(0.0, 0)] + [(-math.inf, 0)] * len(name), {}, defaultdict(list)
    for w in words:
        if w["long_word"] is None:
            known[w["start"], w["end"]] = w["logp"]
        elif name.startswith(w["long_word"], w["start"]):
            longer[w["start"] + len(w["long_word"])].append((w["start"], w["logp"]))
    for end in range(1, len(name) + 1):
        for start in range(max(0, end - STRETCH), end):
            logp = known.get((start, end), -14.0 - 2.3 * (end - start))
            best[end] = max(best[end], (best[start][0] + logp, start))
        for start, logp in longer[end]:
            best[end] = max(best[end], (best[start][0] + logp, start))
    out, end = [], len(name)
    while end:
        out.append(name[best[end][1] : end])
        end = best[end][1]
    return out[::-1]


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Split distinct names (column name) of any length into words, with corpus counts (columns word, n): name, words."""
    total = counts.agg(F.sum("n")).first()[0] or 1
    names = written(names.select("name", F.monotonically_increasing_id().alias("id")), "names")
    length = F.length("name")
    starts = names.select("id", "name", F.explode(F.sequence(F.lit(0), length - 1)).alias("start"))
    spans = starts.select("id", "name", "start", F.explode(F.sequence(F.col("start") + 1, F.least(length, F.col("start") + STRETCH))).alias("end"))
    spans = spans.select("id", "start", "end", F.expr("substring(name, start + 1, end - start)").alias("stretch"))
    found = counts.select(F.substring("word", 1, STRETCH).alias("stretch"), F.when(F.length("word") > STRETCH, F.col("word")).alias("long_word"), F.log(F.col("n") / total).alias("logp"))
    known = spans.join(found, "stretch").groupBy("id").agg(F.collect_list(F.struct("start", "end", "long_word", "logp")).alias("known"))
    split = F.arrow_udf(lambda a, b: pa.array([_likeliest_split(x, y or []) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.list_(pa.string())), "array<string>")
    return names.join(known, "id", "left").select("name", split("name", "known").alias("words"))


def judge_urls(
    urls: DataFrame, counts: DataFrame, rules: dict[str, str], url_col: str = "url", block_words: tuple[str, ...] = BLOCK_WORDS, labelled: DataFrame | None = None
) -> DataFrame:
    """Add host, path, rule, verdict (allow or block) and block_score (log odds) to every row of ``urls``.

    ``counts`` holds word counts of the corpus (word, n). Null URLs and those without ``://`` have an empty host and
    path and are allowed. Columns of those names in the input are replaced. ``labelled`` hosts (columns host, in lower case,
    and blocked) teach the model in place of the block words, and other hosts then teach it nothing; a host with both labels counts
    as blocked.
    """
    host, path = host_and_path(F.col(f"`{url_col}`"))
    rule, by_rule = matching_rule(F.col("host"), F.col("path"), rules)
    rows = urls.drop("host", "path", "rule", "verdict", "block_score").withColumns({"host": host, "path": path})
    path_words = F.filter(F.split(F.regexp_replace(F.lower("path"), "[0-9]+", " 0 "), "[^\\p{L}0]+"), lambda w: w != "")
    kept_path_words = fresh("path_words", rows)
    rows = rows.withColumn(kept_path_words, F.array_join(path_words, " "))

    hosts = rows.groupBy("host", F.col(kept_path_words).alias("path_words")).agg(F.count("*").alias("n"))
    hosts = written(hosts.withColumn("names", F.filter(F.split("host", "[^\\p{L}]+"), lambda w: F.length(w) > 0)), "hosts")
    seeds = F.array(*map(F.lit, block_words))
    counts = written(counts.select("word", F.col("n").cast("double").alias("n")), "word-counts")
    extra = BLOCK_WORD_SHARE * (counts.agg(F.sum("n")).first()[0] or 1)
    counts = counts.union(counts.sparkSession.range(1).select(F.explode(seeds), F.lit(extra))).groupBy("word").agg(F.sum("n").alias("n"))
    names = split_names(hosts.select(F.explode("names").alias("name")).distinct(), counts)
    host_words = hosts.select("host", F.explode("names").alias("name")).distinct().join(names, "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("words"))
    tokens = hosts.join(host_words, "host", "left").withColumn("words", F.coalesce("words", F.array().cast("array<string>")))
    bad = F.arrays_overlap("words", seeds)
    if labelled is not None:
        tokens = tokens.join(labelled.groupBy("host").agg(F.bool_or("blocked").alias("blocked")), "host", "left")
        bad = F.col("blocked")
    tokens = tokens.withColumn("bad", bad).withColumn("words", F.concat("words", F.split("path_words", " ")))
    tokens = written(tokens.select("host", "path_words", "n", "bad", "words"), "url-words")

    seen = tokens.select("n", "bad", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("bad"), F.sum(F.when(~F.col("bad"), F.col("n")).otherwise(0)).alias("good")
    )
    all_bad, all_good, distinct = (x or 0 for x in seen.agg(F.sum("bad"), F.sum("good"), F.count("*")).first())
    n_bad, n_good = (x or 0 for x in tokens.agg(F.sum(F.when(F.col("bad"), F.col("n"))), F.sum(F.when(~F.col("bad"), F.col("n")))).first())
    weight = F.log((F.col("bad") + 1) / (all_bad + distinct + 1)) - F.log((F.col("good") + 1) / (all_good + distinct + 1))
    scores = tokens.select("host", "path_words", F.explode("words").alias("word")).join(seen.select("word", weight.alias("w")), "word")
    scores = scores.groupBy("host", "path_words").agg((F.sum("w") + math.log((n_bad + 1) / (n_good + 1))).alias("block_score"))
    verdict = F.coalesce(by_rule, F.when((F.col("host") != "") & (F.col("block_score") > 0), "block").otherwise("allow"))
    scores = scores.withColumnRenamed("path_words", kept_path_words)
    return rows.join(scores, ["host", kept_path_words], "left").withColumns({"rule": rule, "verdict": verdict}).drop(kept_path_words)


def word_counts(html: Column, pages: DataFrame) -> DataFrame:
    """Counts of lower-cased words in the text between tags: word, n."""
    words = F.split(F.lower(F.regexp_replace(html, "<[^>]*>", " ")), "[^\\p{L}]+")
    return pages.select(F.explode(words).alias("word")).where("word != ''").groupBy("word").agg(F.count("*").alias("n"))
