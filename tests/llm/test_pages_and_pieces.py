"""Main text, URL verdicts and SentencePiece ids over made-up pages, addresses and texts."""

from __future__ import annotations

import os
import struct
import time
import zlib

import sentencepiece
from pyspark.sql import functions as F

from plumeline.llm.main_text import extracted_text, main_text
from plumeline.llm.piece_tokenizer import build_tokenizer, decoded, disagreements, encoded, encoded_words, ids_crc32, opening_ids
from plumeline.llm.url_filter import judge_urls

LONG = "A sentence with some words, and more of them. " * 4
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_main_text():
    page = f"""<html><head><title>T</title><style>p {{}}</style></head><body><nav><a href=x>Menu</a></nav>
      <div class="sidebar-left"><p>{LONG}</p></div><div id=main><h1>A &amp; B</h1><p>{LONG}<p>Short&nbsp;<b>one</b>.<br>Same
      block</p><div class="download">{LONG}</div></div><ul><li><a href=1>Link one</a><li><a href=2>Link two</a></ul>
      <div class="comments"><p>{LONG}</p></div><form><p>{LONG}</p></form><script>var t = "<p>{LONG}";</script>
      <footer>Foot, note.</footer>"""
    text = LONG.strip()
    assert main_text(page) == f"A & B\n{text}\nShort one. Same block\n{text}"
    assert [main_text(x) for x in ("", "<", "plain words", "<nav>only</nav>", "<p>a</p" * 3)][:4] == ["", "<", "plain words", ""]


def test_page_wide_wrappers_keep_the_article():
    text = LONG.strip()
    side = f'<div class="sidebar"><p>{LONG}</p></div><div class="comments"><article class="comment"><p>{LONG}</p></article></div>'
    for name in ("has-sidebar", "no-sidebar", "with-comments"):
        assert main_text(f'<div class="{name}"><article><p>{LONG}</p><p>{LONG}</p></article>{side}</div>') == f"{text}\n{text}"
        assert main_text(f'<div class="{name}"><div><p>{LONG * 3}</p></div>{side}</div>') == (LONG * 3).strip()
    assert main_text(f'<div><p>{LONG}</p></div><div class="comments">{f"<p>{LONG}</p>" * 9}</div>') == text


def test_marked_sections_are_comments():
    assert main_text("<p>One <![if IE]>two<![endif]> three.</p>") == "One two three."
    assert main_text("<p>One.</p><![broken") == "One."


def test_words_of_a_sentence_stay_whatever_they_are_called():
    kept = '<p>It trades at <span class="share-price">42 euros</span> today.</p><p><a href="/x">A sentence that is one link.</a></p>'
    assert main_text(f"<article>{kept}</article>") == "It trades at 42 euros today.\nA sentence that is one link."


def test_time_grows_with_the_page_not_with_its_depth():
    for opened in ("<div>", '<div class="sidebar">', "<article>"):
        start = time.process_time()
        assert main_text(f"{opened}word, " * 8000 + "</b>")
        assert time.process_time() - start < 2


def test_extracted_text_of_odd_pages(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "<p>" * 3000 + LONG), (4, f"<article><p>{LONG * 3000}</p></article>")], "id long, html string")
    got = {r.id: r.t for r in df.select("id", extracted_text(F.col("html")).alias("t")).collect()}
    assert got == {1: "", 2: "", 3: LONG.strip(), 4: (LONG * 3000).strip()}


def test_url_verdicts(spark):
    urls = [None, "no address", "", "HTTP://Shop.COM/En/x?q", "http://a.example.com/en/1", "http://www.example.com/en/", "https://x.net/es/", "https://xnet/es/#a",
            "http://casinogarden.org/a", "http://casinogarden.org/a", "http://flowergarden.org/a", "http://flowers.org/b", "http://garden.org", "http://", "x://h.org?p=/a"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("word", F.lit("x"))
    counts = spark.createDataFrame([("casino", 5), ("garden", 50), ("flower", 40), ("flowers", 30)], "word string, n long")
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(df, counts, rules).collect()}
    assert len(got) == len(urls)
    assert got[0] == got[1] == got[2] == got[13] == ("", "", None, "allow")
    assert got[3] == ("shop.com", "/En/x", "com/", "allow")
    assert got[4][2:] == ("example.com/en/", "block") and got[5][2:] == ("www.example.com/en/", "allow")
    assert got[6][2:] == ("net/es/", "block") and got[7][2] is None
    assert [got[i][3] for i in (8, 9, 10, 11, 12)] == ["block", "block", "allow", "allow", "allow"]
    assert got[14][:2] == ("h.org", "")
    assert judge_urls(df.limit(0), counts, rules).count() == 0


def test_verdicts_do_not_depend_on_corpus_size(spark):
    df = spark.createDataFrame([(1, "http://betgarden.org/"), (2, "http://garden.org/"), (3, "http://bestgarden.org/")], "page_id long, url string")
    for times in (1, 10_000):
        words = [("be", 6000), ("t", 500), ("garden", 300), ("best", 400), ("the", 1_000_000)]
        counts = spark.createDataFrame([(w, n * times) for w, n in words], "word string, n long")
        assert {r.page_id: r.verdict for r in judge_urls(df, counts, {}).collect()} == {1: "block", 2: "allow", 3: "allow"}


TEXTS = ["", " ", "two  words", " lead", "trail ", "a\tb\n\nc", "你好 \U0001f600", "▁x ▁ y", "x▁ y", "<s> </s>", "word " * 2000, "<0x41>"]


def test_pieces_match_sentencepiece(spark):
    with open(MODEL, "rb") as f:
        model = f.read()
    assert disagreements(build_tokenizer(model), model, TEXTS) == []
    spark.sparkContext.addFile(MODEL)
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, None])], "id long, text string")
    name = os.path.basename(MODEL)
    df = df.select("id", encoded(F.col("text"), name).alias("ids"))
    got = {r.id: r for r in df.select("id", "ids", decoded(F.col("ids"), name).alias("text"), ids_crc32(F.col("ids")).alias("crc")).collect()}
    other = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert [got[i].ids for i in range(len(TEXTS))] == [other.encode(t) for t in TEXTS] and got[len(TEXTS)].ids == []
    assert [got[i].text for i in range(len(TEXTS))] == [other.decode(other.encode(t)) for t in TEXTS] and got[len(TEXTS)].text == ""
    assert [got[i].crc for i in range(len(TEXTS))] == [zlib.crc32(struct.pack(f"<{len(x)}I", *x)) for x in map(other.encode, TEXTS)]


def test_words_encoded_together_keep_their_own_ids():
    """Words with spaces, markers or unknown characters among others, in much less time than one by one."""
    with open(MODEL, "rb") as f:
        tokenizer = build_tokenizer(f.read())
    words = [w for i in range(20_000) for w in (f"made{i * 7919 % 99991}up", TEXTS[i % len(TEXTS)][:20])]

    def timed(encode):
        start = time.process_time()
        return encode(), time.process_time() - start

    opens = opening_ids(tokenizer)
    assert encoded_words(tokenizer, opens, words[:2000]) == [struct.pack(f"<{len(x)}I", *x) for x in (tokenizer.encode(w).ids for w in words[:2000])]
    together = min(timed(lambda: encoded_words(tokenizer, opens, words[::2]))[1] for _ in range(3))
    alone = min(timed(lambda: [e.ids for w in words[::2] for e in tokenizer.encode_batch_fast([w])])[1] for _ in range(3))
    assert together < 0.8 * alone


def test_stored_ids_decode_as_in_sentencepiece(spark):
    """Lists with control and unknown ids, or cut within a character."""
    spark.sparkContext.addFile(MODEL)
    other = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    ids = other.encode("two words \U0001f600 x")
    lists = [[], ids, [1, *ids, 2], [0, *ids], ids[2:], *(ids[:n] for n in range(1, len(ids))), *(ids[n:] for n in range(1, len(ids)))]
    df = spark.createDataFrame([*enumerate(lists), (-1, None)], "id long, ids array<int>")
    got = {r.id: r.t for r in df.select("id", decoded(F.col("ids"), os.path.basename(MODEL)).alias("t")).collect()}
    assert got == {-1: "", **{i: other.decode(x) for i, x in enumerate(lists)}}


def test_unigram_model_matches_sentencepiece():
    """A small unigram model written by hand, with byte fallback and white-space clean-up."""

    def field(number, kind, value):
        key = bytes([number << 3 & 127 | kind | (128 if number > 15 else 0)]) + (bytes([number >> 4]) if number > 15 else b"")
        return key + (bytes([len(value)]) if kind == 2 and len(value) < 128 else b"") + value

    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)] + [(f"<0x{i:02X}>", 0.0, 6) for i in range(256)]
    pieces += [(p, -float(i) / 3 - 1, 1) for i, p in enumerate(["▁the", "▁", "he", "t", "▁t", "cat", "c", "a", "at", "▁cat", "s", "h", "e"])]
    data = b"".join(field(1, 2, field(1, 2, p.encode()) + field(2, 5, struct.pack("<f", s)) + field(3, 0, bytes([k]))) for p, s, k in pieces)
    model = data + field(2, 2, field(3, 0, b"\x01") + field(35, 0, b"\x01")) + field(3, 2, field(1, 2, b"identity"))
    assert disagreements(build_tokenizer(model), model, ["the cats", "  the   cat ", "thecat", "é the", "hat"]) == []
