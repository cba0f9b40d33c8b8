"""Deduplication and decontamination against brute force on whole texts."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import repeated_passages, run
from roadstats.llm import decontamination, repeated_bytes
from roadstats.llm import near_duplicates as near
from roadstats.llm.decontamination import find_leaks, without_leaks
from roadstats.llm.mixing import mixed_documents
from roadstats.llm.near_duplicates import near_duplicates, one_of_each
from roadstats.llm.repeated_bytes import common_prefixes, cut_repeats, suffix_array, without_repeats
from roadstats.llm.repeated_words import without_later_copies
from tests.llm.conftest import prose

BEFORE_ALL = -(1 << 63)


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def components(texts, percent: int) -> dict:
    part = {i: i for i, _ in texts if i is not None}
    sets = [(i, shingles(t)) for i, t in texts if i is not None]
    for _ in sets:
        for a, x in sets:
            for b, y in sets:
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    part[a] = part[b] = min(part[a], part[b])
    return part


def test_components_match_brute_force(docs, texts):
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(docs, 85).collect()}
    part = components(texts, 85)
    assert got == {(i, len(shingles(t)), part.get(i)) for i, t in texts}


def test_large_groups_are_joined_beyond_their_pivots(spark, monkeypatch):
    monkeypatch.setattr(near, "PIVOTS", 3)
    monkeypatch.setattr(near, "BLOCK_SHINGLES", 1500)
    rows = []
    for n in range(40):
        words = prose(50, 200).split()
        for k in range(n // 2, n // 2 + 3):
            words[(k * 9) % 200] = f"edit{n}"
        rows.append((n, " ".join(words)))
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 85).collect()}
    assert got == components(rows, 85)


def test_all_texts_of_an_id_are_one_component(spark):
    # The id 9 has four texts, each of which another document has as well.
    rows = [(i, prose(60 + i, 80)) for i in (1, 2, 3, 4)]
    rows += [(9, text) for _, text in rows]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 85).collect()
    assert {r.component_id for r in got} == {1}


def test_one_of_each_group_stays(docs, no_docs):
    kept = one_of_each(docs).collect()
    ids = [r.doc_id for r in kept]
    assert sorted(i for i in ids if i in (10, 11, 12, 13)) == [10]
    assert {20, 21, 22, 30, 34, 35, None} <= set(ids) and len(ids) == len(set(ids))
    assert kept[0].mix == "own column"
    assert one_of_each(no_docs).count() == 0


def test_later_copies_of_word_runs(docs, texts, no_docs):
    first: dict = {}
    words = [(BEFORE_ALL if i is None else i, i, (t or "").encode().split()) for i, t in texts]
    for order, _, w in sorted(words, key=lambda x: x[0]):
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), order)
    want = []
    for order, i, w in words:
        gone = set()
        for k in range(len(w) - 49):
            if first[tuple(w[k : k + 50])] < order:
                gone |= set(range(k, k + 50))
        want.append((i, len(w), len(gone), sha256(b" ".join(x for k, x in enumerate(w) if k not in gone)).hexdigest()))
    got = [(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in without_later_copies(docs).collect()]
    assert Counter(got) == Counter(want) and sum(r[2] for r in want) > 500
    assert without_later_copies(no_docs).count() == 0


def test_suffix_order_and_common_prefixes():
    random = np.random.default_rng(1)
    for size, letters, length in ((60, 1, 16), (200, 2, 20), (300, 3, 40)):
        part = random.integers(97, 97 + letters, size).astype(np.uint8)
        data = np.concatenate([part, part[: size // 2], part])
        padded = data.tobytes() + bytes(length)
        order = suffix_array(data, length)
        shared = common_prefixes(data, order, length)
        heads = [padded[k : k + length] for k in order]
        assert heads == sorted(heads) and sorted(order) == list(range(len(data)))
        assert shared[1:].tolist() == [len(commonprefix([a, b])) for a, b in pairwise(heads)]


def test_repeated_strings(docs, texts, no_docs, monkeypatch):
    places = defaultdict(int)
    data = [(i, (t or "").encode()) for i, t in texts]
    for _, t in data:
        for k in range(len(t) - 399):
            places[t[k : k + 400]] += 1
    want = []
    for i, t in data:
        gone = set()
        for k in range(len(t) - 399):
            if places[t[k : k + 400]] > 1:
                gone |= set(range(k, k + 400))
        runs = sum(k - 1 not in gone for k in gone)
        want.append((i, len(t), len(gone), runs, sha256(bytes(b for k, b in enumerate(t) if k not in gone)).hexdigest()))
    for passages in (1024, 1):  # with one passage in a shard, all matches come from the merge
        monkeypatch.setattr(repeated_bytes, "SHARD_PASSAGES", passages)
        got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in without_repeats(docs).collect()]
        assert Counter(got) == Counter(want)
    cut = {r.doc_id: r.text for r in cut_repeats(docs).collect()}
    assert cut[10] == "" and cut[35] is None and cut[30] == dict(texts)[30]
    assert without_repeats(no_docs).count() == 0 and cut_repeats(no_docs).count() == 0


@pytest.mark.parametrize("passages", [1024, 1])  # with one passage in a shard, all matches come from the merge
def test_first_copies_of_strings_stay(spark, docs, texts, monkeypatch, passages):
    monkeypatch.setattr(repeated_bytes, "SHARD_PASSAGES", passages)
    inside = prose(50, 40)
    extra = [(40, f"{prose(51, 20)} {inside} {prose(52, 20)} {inside}"), (5, f"{prose(53, 30)} {inside}"), (41, prose(51, 20) + " " + inside)]
    rows = [*{(BEFORE_ALL if i is None else i, (t or "").encode()) for i, t in texts if i != 38}, *((i, t.encode()) for i, t in extra)]
    first: dict = {}
    for i, t in sorted(rows):
        for k in range(len(t) - 99):
            first.setdefault(t[k : k + 100], (i, k))
    want = {}
    for i, t in rows:
        gone = {b for k in range(len(t) - 99) if first[t[k : k + 100]] != (i, k) for b in range(k, k + 100)}
        want[i] = bytes(b for k, b in enumerate(t) if k not in gone).decode(errors="ignore")
    both = docs.where("doc_id is null or doc_id != 38").select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    got = {BEFORE_ALL if r.doc_id is None else r.doc_id: r.text or "" for r in cut_repeats(both, 100, keep_first=True).collect()}
    assert got == want and got[10] == dict(texts)[10] and got[11] == "" and inside in got[5] and inside not in got[40]


def test_shared_passages_of_short_words_stay_once(spark):
    random = Random(1)
    passage = " ".join("".join(random.choices("aeiou", k=3)) for _ in range(51))
    rows = [(i, f"{prose(70 + i, 60)}\n{passage}\n{prose(80 + i, 60)}") for i in (1, 2)]
    kept = {r.doc_id: r.text for r in repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()}
    assert kept[1] == rows[0][1] and kept[2].replace("\n", "") == prose(72, 60) + prose(82, 60)


@pytest.mark.parametrize("broadcast", [True, False])
def test_benchmark_items_are_found(spark, docs, texts, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(decontamination, "BROADCAST_SHINGLES", 0)
    passage = prose(2, 90).split()
    edited = passage[10:50]
    edited[2] = "other"
    items = [(1, " ".join(passage[20:60]).upper()), (2, " ".join(edited)), (3, prose(99, 40)), (4, "one two three"), (5, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {
        (i, k) for i, t in texts for k, q in items if q and len(q.split()) >= 5 and len(shingles(q) & shingles(t)) >= 0.8 * len(shingles(q))
    }
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == want == {(i, k) for i in (20, 21, 22) for k in (1, 2)}
    assert without_leaks(docs, benchmark).count() == len(texts) - 3
    assert without_leaks(docs, benchmark.limit(0)).count() == len(texts)


def test_extra_columns_of_any_name_stay(spark):
    names = ("cuts", "cut_doc", "cut_hash", "going_id", "content", "leaked_id", "Leaked_Hash", "of_source", "plan", "mix", "copy")
    passage = prose(50, 120)
    docs = spark.createDataFrame([(1, passage, "s"), (2, passage + " " + prose(51, 90), "s"), (3, passage, None)], "doc_id long, text string, source string")
    docs = docs.withColumns({n: F.lit(n) for n in names})
    benchmark = spark.createDataFrame([(1, prose(51, 20))], "item_id long, text string")
    for kept in (cut_repeats(docs), one_of_each(docs), without_leaks(docs, benchmark)):
        assert kept.columns == docs.columns and kept.count() == kept.where(" and ".join(f"{n} = '{n}'" for n in names)).count() > 0
    mixed = mixed_documents(docs)
    assert mixed.columns == [*docs.columns, "copy_"] and mixed.where("copy = 'copy' and mix = 'mix'").count() == mixed.count() > 0


def test_pipeline_on_odd_rows(spark, texts, scratch):
    # Made up for the test: rows without id, source or text, empty texts, repeated rows.
    sentences = lambda seed: " ".join(f"{prose(seed * 100 + i, 9).capitalize()}." for i in range(30))
    rows = [(i, t, "en", None if n % 4 == 0 else f"s{n % 3}", len(t or "")) for n, (i, t) in enumerate([*texts, *((100 + k, sentences(k)) for k in range(12)), (200, sentences(3))])]
    leaked = sentences(5).split()[20:60]
    spark.createDataFrame([*rows, rows[20]], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/pipeline/documents.parquet")
    spark.createDataFrame([(1, " ".join(leaked)), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/pipeline/benchmark.parquet")
    mix = run(spark, f"{scratch}/pipeline").collect()
    ids = {r.doc_id for r in mix}
    assert ids <= {i for i, _ in texts} | set(range(100, 112)) and len(ids & set(range(100, 112))) >= 6
    assert not ids & {105, 200, 34, 35, 31}
