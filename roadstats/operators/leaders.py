"""Streets whose jams come an hour before those of others."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstats.config import DEFAULT, TrafficConfig
from roadstats.functions.clean import epoch_seconds, with_fact_rows
from roadstats.session import stored

#: Streets in a tile, as an expected value. A task compares two tiles.
TILE = 2048
_FOUND = "block_id string, leader_id string, follows long, block_jams long, leader_jams long, strength double"


def jam_hours(fact: DataFrame, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """Per block the hours, counted from 1970, with a heavily congested reading."""
    hour = F.floor(epoch_seconds(F.col("event_time")) / 3600)
    jams = fact.where((F.col("exponent") > cfg.heavy_exponent) & F.col("event_time").isNotNull())
    return jams.groupBy("block_id").agg(F.collect_set(hour.cast("long")).alias("hours"))


def _compare(k: int):
    """The `k` strongest leaders of one tile for each block of another."""

    def marks(rows: pd.DataFrame, hours: np.ndarray, shift: int) -> np.ndarray:
        out = np.zeros((len(rows), len(hours)), np.float32)
        for line, own in zip(out, rows["hours"], strict=True):
            line[np.searchsorted(hours, np.intersect1d(own + shift, hours))] = 1
        return out

    def work(blocks: pd.DataFrame, leaders: pd.DataFrame) -> pd.DataFrame:
        if blocks.empty or leaders.empty:
            return pd.DataFrame(columns=["block_id", "leader_id", "follows", "block_jams", "leader_jams", "strength"])
        leaders = leaders.sort_values("block_id", ignore_index=True)
        hours = np.unique(np.concatenate(blocks["hours"].tolist()))
        follows = (marks(blocks, hours, 0) @ marks(leaders, hours, 1).T).astype(np.int64)
        follows[blocks["block_id"].to_numpy()[:, None] == leaders["block_id"].to_numpy()] = 0
        own, other = (rows["hours"].str.len().to_numpy() for rows in (blocks, leaders))
        strength = follows * follows / (own[:, None] * other)
        # A stable order keeps equally strong leaders by id.
        best = np.argsort(-strength, axis=1, kind="stable")[:, :k]
        row = np.repeat(np.arange(len(blocks)), best.shape[1])
        at = best.ravel()
        found = {
            "block_id": blocks["block_id"].to_numpy()[row],
            "leader_id": leaders["block_id"].to_numpy()[at],
            "follows": follows[row, at],
            "block_jams": own[row],
            "leader_jams": other[at],
            "strength": strength[row, at],
        }
        return pd.DataFrame(found)[follows[row, at] > 0]

    return work


def jam_leaders(fact: DataFrame, k: int = 3, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """For each block the `k` others whose jam hours most reliably come an hour before its own.

    `follows` counts the block's jam hours that come one hour after one of the leader's, and
    strength is follows² / (block_jams * leader_jams). Equally strong leaders go by id.

    A block's history shrinks to its jam hours first. All blocks are then compared, tile by
    tile: a task multiplies the hours of two tiles and passes on the best `k` per block, so no
    pairs are written and an hour in which all streets are jammed costs no more than others.
    """
    jams = stored(jam_hours(fact, cfg))
    tiles = -(-jams.count() // TILE) or 1
    dealt = jams.withColumn("own", F.pmod(F.xxhash64("block_id"), F.lit(tiles)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    blocks = dealt.withColumn("other", every).groupBy("own", "other")
    leaders = dealt.select("block_id", "hours", F.col("own").alias("other"), every.alias("own")).groupBy("own", "other")
    found = blocks.cogroup(leaders).applyInPandas(_compare(k), _FOUND)
    strongest = Window.partitionBy("block_id").orderBy(F.desc("strength"), "leader_id")
    return (
        found.withColumn("position", F.row_number().over(strongest))
        .where(F.col("position") <= k)
        .select("block_id", "position", "leader_id", "follows", "block_jams", "leader_jams", "strength")
    )


JAM_LEADERS_SQL = with_fact_rows(
    ", jams AS (SELECT DISTINCT block_id, CAST(floor(epoch(event_time) / 3600) AS BIGINT) AS hour FROM fact WHERE exponent > 8 AND event_time IS NOT NULL), "
    "sizes AS (SELECT block_id, count(*) AS n FROM jams GROUP BY 1), "
    "pairs AS (SELECT b.block_id, l.block_id AS leader_id, count(*) AS follows FROM jams b JOIN jams l ON l.hour = b.hour - 1 AND l.block_id <> b.block_id GROUP BY 1, 2), "
    "strong AS (SELECT p.*, b.n AS block_jams, l.n AS leader_jams, follows * follows / (b.n * l.n) AS strength "
    "FROM pairs p JOIN sizes b USING (block_id) JOIN sizes l ON l.block_id = leader_id) "
    "SELECT block_id, CAST(row_number() OVER (PARTITION BY block_id ORDER BY strength DESC, leader_id) AS INTEGER) AS position, "
    "leader_id, follows, block_jams, leader_jams, strength FROM strong QUALIFY position <= 3"
)
