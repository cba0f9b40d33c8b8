"""Repair of conversations whose turns don't alternate.

A sound conversation has an optional system turn and then user and assistant turns in pairs.
Each turn is reduced to one letter for its role and fault, which turns a conversation into a
short word. Conversations often end alike, so their words are read from the end: an automaton
that shares suffixes (a DAWG) has one node for all conversations with the same rest. The cost
of repairing that rest, from each state of the grammar, and the cheapest edits are computed
once per node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstats.functions.measures import running_sum
from roadstats.llm.batches import bound_batches
from roadstats.session import stored

#: Costs of the edits Keep, Insert, Rerole and Delete, and of a truncated turn that stays.
KEEP, INSERT, REROLE, DELETE, TRUNCATED = 0, 2, 2, 3, 1
#: States of the grammar: at the start, or after a system, user or assistant turn.
STATES = "^sua"
FINAL = "^a"
#: The only role that can be added in each state.
NEXT = {"^": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Rows of a conversation whose letters are gathered at once.
CHUNK = 4096

Entry = tuple[int, str, str, object]  # cost, edit, state after it, entry of the rest
WORDS = r"[^\x20\x09-\x0D]"


def _better(options: list[Entry]) -> Entry:
    """The cheapest entry; of equally cheap ones the first edit in the alphabet. In a state no
    two edits begin with the same letter, so this gives the least audit as well."""
    return min(options, key=lambda e: e[:2])


def _with_inserts(own: dict[str, Entry]) -> dict[str, Entry]:
    """Entries of a node when turns may be inserted before anything else happens."""

    def inserted(state: str, rest: Entry) -> Entry:
        return INSERT + rest[0], "I", NEXT[state], rest

    full = {q: _better([e for e in (own.get(q), own.get(NEXT[q]) and inserted(q, own[NEXT[q]])) if e]) for q in "ua"}
    return full | {q: _better([e for e in (own.get(q), inserted(q, full["u"])) if e]) for q in "^s"}


END = _with_inserts({q: (0, "", q, None) for q in FINAL})


def node(letter: str, rest: dict[str, Entry]) -> dict[str, Entry]:
    """Cheapest edits from each state for a turn followed by what `rest` stands for.

    `letter` is `d` for a turn that has to go, else the first letter of its role (`x` for
    others), as a capital if the turn is truncated.
    """
    role, extra = letter.lower(), TRUNCATED * letter.isupper()
    own = {}
    for q in STATES:
        options = [(DELETE + rest[q][0], "D", q, rest[q])]
        if role != "d":
            options.append((REROLE + extra + rest[NEXT[q]][0], "R", NEXT[q], rest[NEXT[q]]))
            if role == NEXT[q] or (role == "s" and q == "^"):
                options.append((KEEP + extra + rest[role][0], "K", role, rest[role]))
        own[q] = _better(options)
    return _with_inserts(own)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk the automaton depth first: words come sorted from their ends, so each one shares
    the nodes it has in common with the word before, and only those of one word are kept."""
    word, path = "", [END]
    for batch in batches:
        rows = []
        for conv, letters in zip(batch["conv"].to_pylist(), batch["letters"].to_pylist(), strict=True):
            ending, shared = letters[::-1], 0
            while shared < min(len(word), len(ending)) and word[shared] == ending[shared]:
                shared += 1
            del path[shared + 1 :]
            for letter in ending[shared:]:
                path.append(node(letter, path[-1]))
            word = ending
            entry, audit, turns, place = path[-1]["^"], [], [], 0
            cost = entry[0]
            while entry[1]:
                _, edit, state, entry = entry
                audit.append(edit)
                place += edit != "I"
                if edit != "D":
                    turns.append({"place": None if edit == "I" else place, "role": None if edit == "K" else ROLES[state]})
            rows.append({"conv": conv, "cost": cost, "audit": "".join(audit), "turns": turns})
        yield pa.RecordBatch.from_pylist(rows, _REPAIR)


_REPAIR = pa.schema(
    [("conv", pa.string()), ("cost", pa.int64()), ("audit", pa.string()), ("turns", pa.list_(pa.struct([("place", pa.int64()), ("role", pa.string())])))]
)


def faulty_turns(turns: DataFrame) -> DataFrame:
    """One row per turn without its text: conv, place (from 1), turn, role, text_hash, fault.

    The fault is the first that applies: `blank` (no visible character), `duplicate` (role
    and text came earlier in the conversation), `truncated` (the last visible character ends no
    sentence), or null. Turns are in the order of `turn`, those without one first, then of role
    and text. A null role or text is empty; rows without conv_id form one conversation.
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.xxhash64(text).alias("text_hash"),
        F.substring(text, 1, 64).alias("beginning"),
        (~F.regexp_like(text, F.lit(WORDS))).alias("blank"),
        (~F.regexp_like(text, F.lit(r"[.!?][\x20\x09-\x0D]*\z"))).alias("truncated"),
    )
    order = [F.col(c) for c in ("turn", "role", "beginning", "text_hash")]
    placed = running_sum(rows, F.lit(1), "place", order, ["conv"]).drop("beginning")
    earlier = F.row_number().over(Window.partitionBy("conv", "role", "text_hash").orderBy("place")) > 1
    fault = F.when(F.col("blank"), "blank").when(earlier, "duplicate").when(F.col("truncated"), "truncated")
    return placed.withColumn("fault", fault).drop("blank", "truncated")


def conversation_words(faults: DataFrame) -> DataFrame:
    """One row per conversation: its letters (see `node`), its roles' first letters, and counts
    of faults, of gaps in `turn` and of neighbours whose roles can't follow each other."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)

    def joined(order: str, *columns: str) -> list:
        rows = F.sort_array(F.collect_list(F.struct(order, *columns)))
        return [F.array_join(rows[c], "").alias(c) for c in columns]

    counts = ("blank", "duplicate", "truncated")
    chunks = (
        faults.select("conv", "place", "turn", "fault", role.alias("roles"), letter.alias("letters"), F.floor(F.col("place") / CHUNK).alias("chunk"))
        .groupBy("conv", "chunk")
        .agg(*joined("place", "roles", "letters"), *[F.count_if(F.col("fault") == c).alias(c) for c in counts])
    )
    words = chunks.groupBy("conv").agg(*joined("chunk", "roles", "letters"), *[F.sum(c).alias(c) for c in counts])
    held = faults.where("turn is not null").groupBy("conv", "turn").agg(F.count("*").alias("n"))
    gaps = held.groupBy("conv").agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps"))
    # Neighbours overlap, so pairs are found by looking ahead.
    legal = F.regexp_count("roles", F.lit("(?=su|ua|au)"))
    return words.join(gaps, "conv", "left").select(
        "conv", "letters", F.coalesce("gaps", F.lit(0)).alias("gaps"), *counts, (F.length("roles") - 1 - legal).cast("long").alias("illegal")
    )


def cheapest_repairs(words: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation: cost, audit (first letters of the edits Keep,
    Insert, Rerole, Delete in order) and the turns it leaves, each with its place before and
    its new role, if any.

    Conversations are dealt by how they end, and equal endings by conversation, so that a very
    common one is spread over many tasks.
    """
    bound_batches(words.sparkSession)
    ending = F.reverse("letters")
    dealt = words.select("conv", "letters", ending.alias("ending")).repartitionByRange(F.substring("ending", 1, 64), F.col("conv"))
    repairs = dealt.sortWithinPartitions("ending").select("conv", "letters").mapInArrow(_repairs, "conv string, cost long, audit string, turns array<struct<place: long, role: string>>")
    return stored(repairs)


def repaired_turns(turns: DataFrame, faults: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv, turn_no (from 0), role, text.

    A text is fetched by conversation, role and content: of equal turns at most one stays.
    """
    steps = repairs.select("conv", F.posexplode("turns").alias("turn_no", "step")).select("conv", "turn_no", "step.place", F.col("step.role").alias("new_role"))
    added = steps.where("place is null").select("conv", "turn_no", F.col("new_role").alias("role"), F.lit("").alias("text"))
    places = faults.select("conv", "place", "role", "text_hash")
    staying = steps.join(places, ["conv", "place"]).select("conv", "turn_no", "new_role", "role", "text_hash")
    keys = ["conv", "role", "text_hash"]
    texts = turns.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("text_hash", F.xxhash64("text"))
    kept = texts.dropDuplicates(keys).join(staying, keys).select("conv", "turn_no", F.coalesce("new_role", "role").alias("role"), "text")
    return kept.unionByName(added)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, read one after the other."""
    last, own = None, hashlib.sha256()
    for batch in batches:
        done = []
        for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv", "role", "text")), strict=True):
            if conv == last:
                own.update(b"\n")
            else:
                if last is not None:
                    done.append((last, own.hexdigest()))
                last, own = conv, hashlib.sha256()
            own.update(f"{role}:{text}".encode())
        yield _digest_rows(done)
    yield _digest_rows([(last, own.hexdigest())] if last is not None else [])


def _digest_rows(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], ["conv", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost,
    audit, repaired_sha256.

    `conversations` has the conv_id of every conversation that should be there, repeats
    allowed; one without turns has nothing to repair. The digest is that of the repaired turns
    as `role:text` lines. See `faulty_turns` for nulls and ties.
    """
    faults = stored(faulty_turns(turns))
    words = stored(conversation_words(faults))
    repairs = cheapest_repairs(words)
    lines = repaired_turns(turns, faults, repairs).repartition("conv").sortWithinPartitions("conv", "turn_no")
    digests = lines.select("conv", "role", "text").mapInArrow(_digests, "conv string, repaired_sha256 string")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    found = words.drop("letters").join(repairs.drop("turns"), "conv").join(digests, "conv", "left")
    all_of_them = conversations.select("conv_id").distinct().withColumn("conv", F.coalesce(F.col("conv_id").cast("string"), F.lit("")))
    nothing = hashlib.sha256().hexdigest()
    return all_of_them.join(found, "conv", "left").select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256"),
    )
