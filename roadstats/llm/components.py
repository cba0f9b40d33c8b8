"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.session import stored


def connected(links: DataFrame) -> DataFrame:
    """Rows (id, component) for every id in `links` (columns a and b, long): the smallest id
    that can be reached.

    Each round every id takes the smallest label among its neighbours and then that label's
    own label, so the rounds grow with the logarithm of the longest path. Labels are stored
    after each round; nothing is gathered on one machine.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("component")))
    while True:
        near = both.join(labels.select(F.col("id").alias("b"), "component"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        taken = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        above = labels.select(F.col("id").alias("label"), F.col("component").alias("up"))
        moved = stored(taken.join(above, "label", "left").select("id", "old", F.least("label", "up").alias("component")))
        labels = moved.select("id", "component")
        if not moved.where("old != component").head(1):
            return labels
