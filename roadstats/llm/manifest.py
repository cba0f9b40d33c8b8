"""Merkle manifest of a table: one digest for all rows, and a proof for each.

Leaves are the digests of rows, 16 neighbours have one parent, and each source has a tree of
its own below the common root. The tree is persistent: a row that arrives changed starts a new
version, which copies only the nodes between that leaf and the root and shares all others.

Trees are worked on in aligned blocks of 256 nodes, two levels at a time. A block's top is a
node of the next, 256 times smaller, table of blocks, so no task sees more than its blocks. On
the way back down each block learns the siblings above it, with which its rows are proved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.functions.measures import running_sum
from roadstats.llm.batches import bound_batches
from roadstats.session import stored

FANOUT = 16
BLOCK_LEVELS = 2
BLOCK = FANOUT**BLOCK_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "path array<struct<left: string, right: string>>, tops array<string>"
_NODE = pa.schema(
    [
        ("tree", pa.string()),
        ("place", pa.int64()),
        ("name", pa.string()),
        ("digest", pa.string()),
        ("path", pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))),
        ("tops", pa.list_(pa.string())),
    ]
)
_REPORT = pa.schema(
    [
        ("doc_id", pa.int64()),
        *((name, pa.string()) for name in ("leaf", "subroot", "root", "proof_sha256", "folded_root")),
        ("verified", pa.bool_()),
        ("new_nodes", pa.list_(pa.string())),
    ]
)


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: each as its byte count, a colon and its text, or `-` if null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def digest(parts: Iterable[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def block_levels(nodes: list[str], total: int) -> list[list[str]]:
    """The levels of a block from its lowest up to its single top; `total` nodes of the tree
    are on the lowest level, in this and other blocks."""
    levels = [nodes]
    while total > 1 and len(levels) <= BLOCK_LEVELS:
        levels.append([digest(levels[-1][i : i + FANOUT]) for i in range(0, len(levels[-1]), FANOUT)])
        total = -(-total // FANOUT)
    return levels


def siblings(levels: list[list[str]], at: int) -> Iterator[tuple[str, str]]:
    """Digests left and right of the way from a node to its block's top, level by level."""
    for level in levels[:-1]:
        first = at - at % FANOUT
        yield "".join(level[first:at]), "".join(level[at + 1 : first + FANOUT])
        at //= FANOUT


def copied_path(leaf: str, path: Iterable[tuple[str, str]]) -> list[str]:
    """The nodes of the version that has `leaf`: the leaf and its ancestors up to the root."""
    nodes = [leaf]
    for left, right in path:
        nodes.append(digest((left, nodes[-1], right)))
    return nodes


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Tables of blocks from the leaves up, and the tops of all trees.

    `nodes` has tree, place (from 0), total (of its tree), digest and `row`, what a node
    stands for.
    """

    @F.arrow_udf("string")
    def top(nodes: pa.Array, totals: pa.Array) -> pa.Array:
        pairs = zip(nodes.to_pylist(), totals.to_pylist(), strict=True)
        return pa.array([block_levels([n["digest"] for n in own], total)[-1][0] for own, total in pairs], pa.string())

    tables = []
    while True:
        block = F.floor(F.col("place") / BLOCK).cast("long").alias("block")
        blocks = nodes.groupBy("tree", "total", block).agg(F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("nodes"))
        tables.append(stored(blocks))
        above = tables[-1].select(
            "tree",
            F.col("block").alias("place"),
            F.ceil(F.col("total") / BLOCK).cast("long").alias("total"),
            top("nodes", "total").alias("digest"),
            F.lit(None).cast("string").alias("row"),
        )
        nodes = stored(above)
        if not nodes.where("total > 1").head(1):
            return tables, nodes


def _descend(blocks: DataFrame, above: DataFrame, row: Callable[..., dict], schema: pa.Schema, ddl: str) -> DataFrame:
    """One row per node, made by `row` from the node, its siblings up to the root and the tops
    of the trees it is in. `above` has the path and tops of each block's top."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                levels = block_levels([n["digest"] for n in block["nodes"]], block["total"])
                up = [(p["left"], p["right"]) for p in block["path"]]
                rows = [row(block["tree"], node, [*siblings(levels, i), *up], block["tops"]) for i, node in enumerate(block["nodes"])]
                yield pa.RecordBatch.from_pylist(rows, schema)

    tops = above.select("tree", F.col("place").alias("block"), "path", "tops")
    return blocks.join(tops, ["tree", "block"]).select("tree", "total", "nodes", "path", "tops").mapInArrow(work, ddl)


def _node(tree: str, node: dict, path: list[tuple[str, str]], tops: list[str]) -> dict:
    pairs = [{"left": left, "right": right} for left, right in path]
    return {"tree": tree, "place": node["place"], "name": node["row"], "digest": node["digest"], "path": pairs, "tops": tops}


def _leaf(tree: str, node: dict, path: list[tuple[str, str]], tops: list[str]) -> dict:
    root, subroot = tops
    received = node["row"]["received"]
    version = copied_path(received, path)
    return {
        "doc_id": node["row"]["doc_id"],
        "leaf": node["digest"],
        "subroot": subroot,
        "root": root,
        "proof_sha256": digest(part for pair in path for part in pair),
        "folded_root": version[-1],
        "verified": version[-1] == root,
        "new_nodes": None if received == node["digest"] else version,
    }


def verify_received(docs: DataFrame, received: str = "received_text") -> DataFrame:
    """Build the manifest of `docs` and check each row as it was received: doc_id, leaf,
    subroot, root, proof_sha256, folded_root, verified, new_nodes.

    Leaves cover doc_id, source, lang, n_chars and text; `received` names the column with the
    text that arrived. `folded_root` follows from the received row and the siblings of the
    original one, and is the root unless the row has changed. `new_nodes` are the nodes of the
    version that a changed row starts, from its leaf to its root; null if nothing changed.

    A source's leaves are in the order of doc_id, a missing one first; rows that share it go by
    their digest. Rows without source have a tree of their own, the first. Every row is a
    leaf, repeated ones too. No rows give no rows.
    """
    bound_batches(docs.sparkSession)
    text = F.col(received)
    leaf = row_digest(*map(F.col, FIELDS))
    arrived = F.when(text.eqNullSafe(F.col("text")), F.col("digest")).otherwise(row_digest(*map(F.col, FIELDS[:-1]), text))
    # The mark keeps the order of sources and tells a missing source from an empty one.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    leaves = docs.withColumn("digest", leaf).select(tree.alias("tree"), "digest", F.struct("doc_id", arrived.alias("received")).alias("row"))
    placed = _placed(leaves, [F.col("row.doc_id"), F.col("digest"), F.col("row.received")], ["tree"])
    tables, subroots = _climb(placed)
    named = subroots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("row"))
    upper_tables, root = _climb(_placed(named, [F.col("row")], ["tree"]))

    ddl = f"tree string, place long, name string, digest string, {_PATH}"
    above = root.select("tree", "place", F.expr("array()").cast("array<struct<left: string, right: string>>").alias("path"), F.array("digest").alias("tops"))
    for blocks in reversed(upper_tables):
        above = _descend(blocks, above, _node, _NODE, ddl)
    above = above.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.concat("tops", F.array("digest")).alias("tops"))
    for blocks in reversed(tables[1:]):
        above = _descend(blocks, above, _node, _NODE, ddl)
    report = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean, new_nodes array<string>"
    return _descend(tables[0], above, _leaf, _REPORT, report)


def _placed(nodes: DataFrame, order: list[Column], trees: list[str]) -> DataFrame:
    """`nodes` with their place in their tree, from 0, and its number of nodes."""
    numbered = running_sum(nodes, F.lit(1), "place", order, trees, total_out="total")
    return numbered.select("tree", (F.col("place") - 1).alias("place"), "total", "digest", "row")
