"""Shards, the dataset manifest and the repair of conversations."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadstats.llm.conversations import repair_report
from roadstats.llm.manifest import verify_received
from roadstats.llm.sharding import in_shards, permuted, place_of, row_at, shard_report, write_shards
from tests.llm.conftest import prose


@pytest.mark.parametrize("n", [1, 2, 5, 64, 65, 1000, 4097])
def test_permutation_of_any_size(n):
    numbers = np.arange(n)
    moved = permuted(numbers, n, seed=3)
    assert sorted(moved.tolist()) == numbers.tolist()
    assert (permuted(moved, n, seed=3, inverse=True) == numbers).all()
    shard, slot = place_of(numbers, n, 7, seed=3)
    assert (row_at(shard, slot, n, 7, seed=3) == numbers).all()
    if n > 60:
        assert (moved != permuted(numbers, n, seed=4)).any()
        assert abs(np.corrcoef(numbers, moved)[0, 1]) < 0.4


def test_shards(spark, docs, texts, no_docs, scratch):
    rows = in_shards(docs.withColumn("slot", F.lit("own")).withColumn("_rs_v", F.lit(1)), 4).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s in range(4) for i in range(sizes[s])]
    again = in_shards(docs.repartition(5, "text"), 4).collect()
    assert sorted((r.shard, r.slot, r.text or "") for r in again) == sorted((r.shard, r.slot, r.text or "") for r in rows)
    report = {(r.doc_id, r.size, r.law, r.grown_shard) for r in shard_report(docs).collect()}
    assert report == {(i, len((t or "").encode()) + 1, "rows", None) for i, t in texts}
    assert shard_report(no_docs).count() == 0

    folder = f"{scratch}/shards"
    write_shards(docs, folder, 4)
    assert Counter(r.shard for r in spark.read.parquet(folder).collect()) == sizes
    one = [r.slot for r in spark.read.parquet(f"{folder}/shard=0").collect()]
    assert one == list(range(sizes[0]))


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tops(nodes, found, at):
    """All levels of a tree at once; adds each leaf's siblings to `found`, by its place."""
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for leaf, place in at.items():
            run = runs[place // 16]
            found[leaf].append((run[: place % 16], run[place % 16 + 1 :]))
            at[leaf] = place // 16
        nodes = [_h(*run) for run in runs]
    return nodes[0]


def _manifest(rows):
    """The same manifest in plain Python, for rows with distinct ids."""
    paths, subroots, sources = defaultdict(list), {}, defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        sources[row[1]].append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for source in order:
        subroots[source] = _tops([_leaf(*r[:5]) for r in sources[source]], paths, {r[0]: i for i, r in enumerate(sources[source])})
    upper = defaultdict(list)
    root = _tops([subroots[s] for s in order], upper, {s: i for i, s in enumerate(order)})
    out = set()
    for source in order:
        for row in sources[source]:
            path = paths[row[0]] + upper[source]
            folded = _leaf(*row[:4], row[5])
            for left, right in path:
                folded = _h(*left, folded, *right)
            proof = _h(*(x for left, right in path for x in left + right))
            out.add((row[0], _leaf(*row[:5]), subroots[source], root, proof, folded, folded == root))
    return out


COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, received_text string, row string, tree long"


@pytest.mark.parametrize("sources", [1, 3, 40])
def test_manifest(spark, sources):
    random = Random(sources)
    rows = [(None, None, None, None, None, None, "own", 1)]
    for i in range(700):
        # The first source has more than one block of leaves, the others few.
        source = "häuser" if random.random() < 0.6 else random.choice([None, "", *(f"s{n}" for n in range(sources))])
        text = random.choice([None, "", prose(i, 8).title()])
        received = text.lower() if text and random.random() < 0.3 else text
        rows.append((i, source, random.choice(["en", None]), len(text or ""), text, received, "own", 1))
    got = verify_received(spark.createDataFrame(rows, COLUMNS).repartition(3)).collect()
    assert {tuple(r)[:7] for r in got} == _manifest(rows) and len(got) == len(rows)
    changed = {r[0] for r in rows if r[4] != r[5]}
    assert {r.doc_id for r in got if not r.verified} == changed == {r.doc_id for r in got if r.new_nodes}
    assert all(r.new_nodes[-1] == r.folded_root for r in got if r.new_nodes)


def test_manifest_of_few_rows(spark):
    row = (5, None, "en", 3, "abc", "abc", None, None)
    one = verify_received(spark.createDataFrame([row], COLUMNS)).collect()[0]
    assert one.leaf == one.subroot == one.root == one.folded_root == _leaf(*row[:5]) and one.proof_sha256 == _h()
    twice = verify_received(spark.createDataFrame([row, row], COLUMNS)).collect()
    assert len(twice) == 2 and all(r.verified and r.root == _h(one.leaf, one.leaf) for r in twice)
    assert verify_received(spark.createDataFrame([], COLUMNS)).count() == 0


@cache
def _audits(n):
    """All edits of n turns with up to two insertions before each and at the end."""
    return list(product(*([["", "I", "II"], "KRD"] * n), ["", "I", "II"]))


def _repair(turns):
    """The cheapest repair found by trying all edits."""
    seen, faults = set(), []
    for role, text in turns:
        visible = re.sub(r"[\x20\x09-\x0D]+", "", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    best = None
    for steps in _audits(len(turns)):
        audit, cost, at, out = "".join(steps), 0, 0, []
        for edit in audit:
            wanted = "assistant" if out and out[-1][0] == "user" else "user"
            if edit == "I":
                cost += 2
                out.append((wanted, ""))
                continue
            (role, text), fault = turns[at], faults[at]
            at += 1
            if edit == "D":
                cost += 3
                continue
            if fault in ("blank", "duplicate"):
                break
            cost += (fault == "truncated") + 2 * (edit == "R")
            out.append((wanted if edit == "R" else role, text))
        else:
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in out)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs), *best)


def test_repair_against_all_edits(spark):
    random, rows, want = Random(5), [], {}
    # Made up for the test: short turns in any order, many of them damaged.
    for conv in range(300):
        turns = [(random.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), random.choice(["A.", "Why?", "b", " \n", "C! ", "d\n"])) for _ in range(random.randint(0, 4))]
        want[conv] = _repair(turns)
        rows += [(conv, 2 * i if i else 0, role, text, "own") for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(3)
    ids = spark.range(300).withColumnRenamed("id", "conv_id")
    got = {r.conv_id: r for r in repair_report(table, ids.union(ids)).collect()}
    assert {c: tuple(r)[2:] for c, r in got.items()} == want
    sizes = Counter(r[0] for r in rows)
    assert all(r.gaps == max(0, sizes[c] - 1) for c, r in got.items())


def test_repair_of_odd_rows(spark):
    rows = [(1, None, None, None), (1, None, "user", "Hi."), (1, None, "assistant", "Hello."), (None, 3, "user", "x" * 100_000 + "."), (None, 3, "user", "x" * 100_000 + "."), (None, 7, "assistant", "Yes.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: tuple(r)[1:8] for r in repair_report(table, table).collect()}
    assert got == {1: (0, 1, 0, 0, 1, 7, "DIKKI"), None: (3, 0, 1, 0, 1, 3, "KDK")}
    assert repair_report(table.limit(0), table.limit(0)).count() == 0
    long = spark.range(20_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"))
    row = repair_report(long, long).first()
    assert (row.cost, row.audit) == (0, "K" * 20_000)
