"""Language-model scoring: prediction by partial matching over bytes.

A byte is predicted by the longest context that occurs in the training texts; if it was never
seen there, the model escapes to the next shorter context, in which the bytes that the longer
one has seen are excluded. The contexts of all training texts are counted, and each text's
score is the sum of its bytes' log10 probabilities. A byte's probability depends on nothing
but the run that it ends, so texts look frequent runs up in a table of fixed size and are
joined with the probabilities of all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstats.llm.batches import bound_batches
from roadstats.llm.hashing import word_hashes
from roadstats.session import stored

ORDER = 5
#: 0xFF occurs in no UTF-8 text: it stands before a text's start and for its end.
EDGE = 0xFF
#: Slots of the table of frequent runs that travels with the tasks (64 MB). A run's slot is its
#: remainder by this prime; the most frequent run of a slot has it, the others are joined.
SLOTS = 4_194_301
#: Words that hold this share of all training words are looked up in a table that travels
#: with the tasks (at most that many rows, 16 MB); rarer words are joined.
WORD_SHARE = 1 / 1_000_000


def held_out(fold: int = 2, folds: int = 7) -> Column:
    """Whether a document is kept from training: crc32 of its id as text, modulo `folds`."""
    number = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return number % folds == fold


def _symbols(text: bytes) -> np.ndarray:
    return np.frombuffer(b"\xff" * ORDER + text + b"\xff", np.uint8)


def _runs(text: bytes) -> np.ndarray:
    """For each byte and the end, the run of ORDER + 1 bytes that it ends, as a number."""
    run = _symbols(text).astype(np.int64)
    n = len(text) + 1
    return sum(run[j : j + n] << 8 * (ORDER - j) for j in range(ORDER + 1))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of equal keys; keys come out in order."""
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[firsts], np.add.reduceat(counts, firsts) if len(keys) else counts


class _Counter:
    """Counts of int64 keys of one kind; passes them on when they have grown to many."""

    def __init__(self, kind: int, most: int = 2_000_000):
        self.kind, self.most, self.new, self.size, self.parts = kind, most, [], 0, []

    def add(self, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.new.append(keys)
        self.size += len(keys)
        if self.size > 1_000_000:
            yield from self.flush(self.most)

    def flush(self, most: int = 0) -> Iterator[pa.RecordBatch]:
        if self.new:
            self.parts.append(np.unique(np.concatenate(self.new), return_counts=True))
            self.new, self.size = [], 0
        if sum(len(keys) for keys, _ in self.parts) > most:
            self.parts = [_merged(self.parts)]
        if self.parts and len(self.parts[0][0]) > most // 2:
            for keys, counts in self.parts:
                kind = pa.array(np.full(len(keys), self.kind, np.int32))
                yield pa.RecordBatch.from_arrays([kind, pa.array(keys), pa.array(counts)], ["kind", "key", "n"])
            self.parts = []


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of byte runs (kind 0) and of words (kind 1)."""
    runs, words = _Counter(0), _Counter(1)
    for batch in batches:
        for text in batch["text"]:
            text = (text.as_py() or b"").lower()
            yield from runs.add(_runs(text))
            yield from words.add(word_hashes(text).view(np.int64))
    yield from runs.flush()
    yield from words.flush()


def _low(gram: Column, size: Column) -> Column:
    """The last `size` bytes of a run."""
    return gram.bitwiseAND(F.element_at(F.array(*(F.lit((1 << 8 * i) - 1) for i in range(ORDER + 2))), size + 1))


def _orders(runs: DataFrame, *columns: str) -> DataFrame:
    """Each run once per order: `gram` is its last byte with a context of `order` bytes."""
    orders = F.explode(F.array(*map(F.lit, range(ORDER + 1))))
    return runs.select("key", *columns, orders.alias("order")).withColumn("gram", _low(F.col("key"), F.col("order") + 1))


def seen_bytes(runs: DataFrame) -> DataFrame:
    """Rows (order, gram, n, p, escape) for every byte seen after every context; `runs` has each
    run of ORDER + 1 bytes (`key`) with its count (`n`).

    `p` is the byte's probability. The escape's share is the number of different bytes seen, and
    nothing when no byte is left to escape to.
    """
    grams = _orders(runs, "n").groupBy("order", "gram").agg(F.sum("n").alias("n")).withColumn("context", F.shiftright("gram", 8))
    context = Window.partitionBy("order", "context")
    sums = grams.withColumn("total", F.sum("n").over(context)).withColumn("kinds", F.count("*").over(context))
    escape = F.when(F.col("kinds") < 256, F.col("kinds")).otherwise(0)
    return sums.select("order", "gram", "n", (F.col("n") / (F.col("total") + escape)).alias("p"), (escape / (F.col("total") + escape)).alias("escape"))


def unseen_runs(runs: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows (key, gain) with the log10 probability of runs that are not in `seen`.

    A byte that a context has not seen gets the escape's share, divided among the unseen bytes
    as the shorter context has them. A byte seen after a context is seen after all shorter
    ones, so the escapes of the longer contexts add up to the first one that knows it.
    """
    shorter = seen.select((F.col("order") + 1).alias("order"), F.col("gram").alias("low"), F.col("p").alias("before"))
    taken = seen.withColumn("low", _low(F.col("gram"), F.col("order"))).join(shorter, ["order", "low"], "left")
    escapes = taken.groupBy("order", F.shiftright("gram", 8).alias("context")).agg(
        (F.log10(F.max("escape")) - F.log10(1 - F.sum(F.coalesce("before", F.lit(1 / 256))))).alias("step")
    )
    known = seen.select("order", "gram", F.log10("p").alias("known"))
    found = _orders(runs).join(known, ["order", "gram"], "left").withColumn("context", F.shiftright("gram", 8)).join(stored(escapes), ["order", "context"], "left")
    steps = F.sum(F.when(F.col("known").isNull(), F.coalesce("step", F.lit(0.0))).otherwise(0.0))
    longest = F.max(F.when(F.col("known").isNotNull(), F.struct("order", "known")))["known"]
    return found.groupBy("key").agg((steps + F.coalesce(longest, F.lit(float(-np.log10(256))))).alias("gain"))


def _frequent_runs(seen: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The run of each slot, -1 if it has none, and the run's log10 probability."""
    best = F.max(F.struct("n", "gram", "p")).alias("best")
    rows = seen.where(F.col("order") == ORDER).groupBy((F.col("gram") % SLOTS).alias("slot")).agg(best).select("best.gram", "best.p").toArrow()
    keys, gains = np.full(SLOTS, -1, np.int64), np.zeros(SLOTS)
    slots = rows["gram"].to_numpy() % SLOTS
    keys[slots], gains[slots] = rows["gram"].to_numpy(), np.log10(rows["p"].to_numpy())
    return keys, gains


SCORED = "doc_id long, held_out boolean, n_tokens long, known long, base double, score double, rare array<long>, runs array<long>, times array<long>"


def score_documents(docs: DataFrame, is_held_out: Column | None = None) -> DataFrame:
    """One row per row of `docs`: its log10 probability under the byte model (`score`) and
    under single words (`base_score`).

    Both learn from the whole texts of the documents that are not held out; A-Z are
    lower-cased. Tokens are the words and one end per text. `base_score` adds one to every
    count, with one more kind for words never seen; `n_known` tokens occur in training. A null
    text is empty, and repeated rows are scored each on its own.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), (is_held_out if is_held_out is not None else held_out()).alias("held_out"))
    training = texts.where(~F.col("held_out"))
    counts = stored(training.select("text").mapInArrow(_count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n")))
    words = counts.where("kind = 1").select("key", "n")
    ends = training.count()
    n, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("key")).first()
    n, kinds = n + ends, kinds + (ends > 0)
    frequent = words.where(F.col("n") > n * WORD_SHARE).orderBy("key").toArrow()
    seen = stored(seen_bytes(counts.where("kind = 0").select("key", "n")))
    sent = docs.sparkSession.sparkContext.broadcast((*_frequent_runs(seen), frequent["key"].to_numpy(), frequent["n"].to_numpy()))
    floor = float(np.log10(n + kinds + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, run_gains, keys, times = sent.value
        gains = np.log10(np.append(times, 0) + 1.0)
        keys = np.append(keys, np.iinfo(np.int64).max)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = (text.as_py() or b"").lower()
                own = word_hashes(text).view(np.int64)
                at = np.searchsorted(keys[:-1], own)
                hit = keys[at] == own
                tokens = len(own) + 1
                base = gains[at[hit]].sum() + np.log10(ends + 1.0) - tokens * floor
                runs = _runs(text)
                slot = runs % len(slots)
                found = slots[slot] == runs
                others = np.unique(runs[~found], return_counts=True)
                rows.append((tokens, int(hit.sum()) + (ends > 0), float(base), float(run_gains[slot[found]].sum()), own[~hit], *others))
            columns = list(zip(*rows, strict=True)) or [()] * 7
            types = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), *[pa.list_(pa.int64())] * 3)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], *(pa.array(c, k) for c, k in zip(columns, types, strict=True))],
                [part.split()[0] for part in SCORED.split(", ")],
            )

    scored = stored(texts.mapInArrow(score, SCORED).withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rare").alias("key")).groupBy("row", "key").agg(F.count("*").alias("times"))
    gained = rare.join(words, "key").select("row", F.col("times").alias("more"), (F.col("times") * F.log10(F.col("n") + 1)).alias("base_gain"), F.lit(0.0).alias("gain"))
    others = scored.select("row", "held_out", F.explode(F.arrays_zip("runs", "times")).alias("x")).select("row", "held_out", F.col("x.runs").alias("key"), "x.times")
    known = seen.where(F.col("order") == ORDER).select(F.col("gram").alias("key"), F.log10("p").alias("gain"))
    unseen = stored(others.where("held_out").select("key").distinct().join(known, "key", "left_anti"))
    predicted = stored(known.unionByName(unseen_runs(unseen, seen)))
    predictions = others.join(predicted, "key").select("row", F.lit(0).alias("more"), F.lit(0.0).alias("base_gain"), (F.col("times") * F.col("gain")).alias("gain"))
    sums = gained.unionByName(predictions).groupBy("row").agg(*(F.sum(c).alias(c) for c in ("more", "base_gain", "gain")))
    return scored.drop("rare", "runs", "times").join(sums, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("base_gain", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score"),
    )
