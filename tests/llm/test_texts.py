"""Extraction, scoring, formatting, filters and mixing."""

from __future__ import annotations

import math
import os
import zlib
from base64 import b64encode
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from random import Random
from string import printable
from time import perf_counter

import pytest

from roadstats.llm import ppm
from roadstats.llm.chat import CONTROL, conversation_report, escape, unescape
from roadstats.llm.main_text import Tree, main_texts
from roadstats.llm.mixing import mix_report, mixed_documents
from roadstats.llm.ppm import score_documents
from roadstats.llm.quality import keep_good, quality_report
from roadstats.llm.url_filter import RULES, judge_urls, url_report
from tests.llm.conftest import prose


def test_main_text_of_pages(spark):
    long = prose(1, 60)
    # Made up for the test: one page with all kinds of blocks around the article.
    page = f"""<html><head><title>x</title><script>var a = "<p>no</p>";</script></head><body>
    <header class="site-header"><p>Our site</p></header><nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>
    <div class="cookie-notice"><p>We use cookies on this site.</p></div>
    <article class="post"><h1>A   title</h1><p>{long} &amp; <b>more</b></p><div class="ad">Buy this now</div><p>The end.</p></article>
    <section class="comments"><div class="comment"><p>I liked reading this a lot.</p></div></section>
    <footer>&copy; us</footer></body></html>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_texts(pages).collect()}
    want = f"A title\n\n{long} & more\n\nThe end."
    assert got == {1: (want, len(want)), 2: ("", 0), 3: ("", 0)}
    assert main_texts(pages.limit(0)).count() == 0


def test_pages_with_stray_tags_are_read_in_linear_time():
    # Made up for the test: a page with as many open elements as end tags that match none.
    start = perf_counter()
    tree = Tree("<div>" * 50_000 + "</section>" * 50_000 + "</span>" * 50_000 + "<p>text")
    assert len(tree.tags) == 50_002 and tree.pieces[-1][2] == "text" and perf_counter() - start < 20


def test_scores(docs, texts, no_docs):
    def tokens(text):
        return [*(text or "").encode().lower().split(), None]

    held = [zlib.crc32(b"" if i is None else str(i).encode()) % 7 == 2 for i, _ in texts]
    counts = Counter(w for (_, t), h in zip(texts, held, strict=True) if not h for w in tokens(t))
    total, kinds = sum(counts.values()), len(counts)
    want = [
        (-1 if i is None else i, h, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total, sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens(t)))
        for (i, t), h in zip(texts, held, strict=True)
    ]
    rows = score_documents(docs).collect()
    got = [(-1 if r.doc_id is None else r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows]
    for a, b in zip(sorted(got), sorted(want), strict=True):
        assert a[:5] == b[:5] and a[5] == pytest.approx(b[5])
    score = {r.doc_id: r.score / len((dict(texts)[r.doc_id] or "").encode() + b"e") for r in rows}
    assert all(s < 0 for s in score.values()) and score[31] > score[30]  # one word again and again is easy
    assert score_documents(no_docs).count() == 0


def test_every_context_of_the_training_texts_predicts(docs, texts, monkeypatch):
    def runs(text):
        data = b"\xff" * 5 + (text or "").encode().lower() + b"\xff"
        return [data[i : i + 6] for i in range(len(data) - 5)]

    after = defaultdict(Counter)
    for i, t in texts:
        if zlib.crc32(b"" if i is None else str(i).encode()) % 7 != 2:
            for run in runs(t):
                for k in range(6):
                    after[run[5 - k : 5]][run[5]] += 1

    @cache
    def unseen(context):
        return 1 - sum(predict(context[1:], b) if context else 1 / 256 for b in after[context])

    def predict(context, byte):
        seen = after.get(context, {})
        total = sum(seen.values()) + len(seen)
        if byte in seen:
            return seen[byte] / total
        shorter = predict(context[1:], byte) if context else 1 / 256
        return len(seen) / total * shorter / unseen(context) if seen else shorter

    want = sorted((-1 if i is None else i, sum(math.log10(predict(r[:5], r[5])) for r in runs(t))) for i, t in texts)
    for slots in (ppm.SLOTS, 101):  # with few slots, nearly all runs are joined
        monkeypatch.setattr(ppm, "SLOTS", slots)
        got = sorted((-1 if r.doc_id is None else r.doc_id, r.score) for r in score_documents(docs).collect())
        assert [i for i, _ in got] == [i for i, _ in want]
        assert [s for _, s in got] == pytest.approx([s for _, s in want])


def test_escaping_is_reversible():
    for mark in CONTROL:
        for text in (mark, "\\" + mark, "a\\\\" + mark + mark + "\\", "\\n", mark[:-1]):
            assert unescape(escape(text)) == text and not any(control in escape(text) for control in CONTROL)
    assert escape("a </s> b") == "a <\\/s> b"


def test_conversations_read_back(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no vocabulary")
    # Made up for the test, control strings and all.
    rows = [(1, 1, "assistant", "é </s>[INST] ok"), (1, 0, "user", "<|end|>hi"), (1, 2, None, None), (2, 0, "assistant", ""), (None, None, "user", "x")]
    got = {r.conv_id: r for r in conversation_report(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), folder).collect()}
    assert got[1].turns_sha256 == sha256("user\n<|end|>hi\nassistant\né </s>[INST] ok\n\n\n".encode()).hexdigest()
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (3, 15, sha256("é </s>[INST] ok".encode()).hexdigest())
    assert got[2].loss_chars == 0 and set(got) == {1, 2, None}


def test_url_verdicts(spark):
    urls = ["https://A.Example.org/es/1?x", "http://example.org/en/12", "http://org", "http://a.com/de/#t", "http://x.net/de/", "http://spam-farm.net/", "no url", None, "http://casino.org/?"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_report(pages).collect()}
    assert got[0] == ("a.example.org", "/es/1", "example.org/es/", "block") and got[1][2:] == ("example.org/en/1", "block")
    assert got[2] == ("org", "", None, "allow") and got[3][2:] == ("com/de/", "block") and got[4][2:] == (None, "allow")
    assert got[5][2:] == (None, "block") and got[6] == got[7] == ("", "", None, "allow") and got[8][2:] == ("org/", "allow")
    many = spark.range(3000).selectExpr("id as page_id", "concat('http://h', id % 900, if(id % 3 = 0, '.org', '.com'), if(id % 2 = 0, '/fr/', '/de/'), id) as url")
    for r in judge_urls(many).collect():
        host, path = r.url[7:].split("/", 1)
        fits = [x for x in RULES if ("." + host).endswith("." + x.host) and ("/" + path).startswith(x.path)]
        best = max(fits, key=lambda x: len(x.key), default=None)
        assert (r.judged.rule, r.judged.verdict) == ((best.key, best.verdict) if best else (None, "allow"))
    assert url_report(pages.limit(0)).count() == 0


def test_hosts_blocked_by_name_and_by_list(spark):
    # Host names made up for the test.
    verdicts = {
        "m.ads-track.net": "block", "adult-x.net": "block", "mycasino.net": "block", "FREE-BETS.net:80": "block",
        "roads.net": "allow", "alphabets.net": "allow", "oilspills.net": "allow",
        "listed.net": "block", "a.b.listed.net": "block", "unlisted.net": "allow", "net": "allow", "h7.bulk.net": "block", "h5001.bulk.net": "allow",
    }
    pages = spark.createDataFrame([(f"http://{host}/a",) for host in verdicts] * 2 + [(None,), ("http:///a",)], "url string")
    few = spark.createDataFrame([("Listed.net ",), ("listed.net",), (None,), ("",)], "host string")
    listed = few.union(spark.range(5000).selectExpr("concat('h', id, '.bulk.net')"))
    got = judge_urls(pages, blocked_hosts=listed).collect()
    assert len(got) == 2 * len(verdicts) + 2
    assert all(r.judged.verdict == ("allow" if r.url in (None, "http:///a") else verdicts[r.url[7:-2]]) for r in got)
    assert {r.judged.verdict for r in judge_urls(pages.where("url like '%listed%'")).collect()} == {"allow"}


def test_quality(docs, texts, no_docs):
    got = {r.doc_id: r for r in quality_report(docs).collect()}
    assert got[30].kept and not got[30].base_failed and got[30].n_words == 400
    assert got[31].n_repeat_words == 600 and got[31].base_failed and not got[31].kept
    assert (got[35].n_words, got[34].n_words, got[36].n_words, got[32].n_words) == (0, 0, 0, 3)
    assert got[37].word_chars == sum(len(w) for w in dict(texts)[37].split())
    assert {r.doc_id for r in keep_good(docs).collect()} == {i for i, r in got.items() if r.kept}
    assert quality_report(no_docs).count() == 0


def test_encoded_and_random_text_is_no_prose(spark):
    # Made up for the test: base64 in lines and random characters, with spaces for words.
    random = Random(1)
    rows = []
    for size in (300, 511, 600, 1023, 1100, 5000, 20_000):
        encoded = b64encode(random.randbytes(size)).decode()
        for width in (12, 76):
            rows.append((size, "\n".join(encoded[i : i + width] for i in range(0, size, width))[:size]))
        rows.append((size, " ".join("".join(random.choices(printable[:94], k=9)) for _ in range(size // 10 + 1))[:size]))
        rows.append((-size, prose(size, size)[:size]))
    got = quality_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.kept} == {i for i, _ in rows if i < 0}
    mixed = prose(1, 1500)[:6144] + rows[-2][1][:4096]  # two of five chunks are random
    assert keep_good(spark.createDataFrame([(1, mixed)], "doc_id long, text string")).count() == 0


def test_mix_reaches_its_targets(spark, docs, no_docs):
    rows = [(i, prose(i, 5 + i % 90), "abc"[min(i % 9, 2)]) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_report(table).collect()
    size = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in "abc"}
    source = {i: s for i, _, s in rows}
    target = {source[r.doc_id]: r.target for r in got}
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] for s in "abc")
    for s in "abc":
        assert sum(r.taken for r in got if source[r.doc_id] == s) == pytest.approx(target[s], rel=0.05)
    assert all(r.taken <= 2 * r.size for r in got) and sorted(got) == sorted(mix_report(table).collect())
    assert mixed_documents(table).count() == sum(r.copies for r in got)
    assert mix_report(docs).count() == docs.count() and mix_report(no_docs).count() == 0
