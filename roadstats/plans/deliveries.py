"""What re-deliveries do to stored tables: marts kept current, thin days held back, and each
delivered reading set beside the last loaded one."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstats.config import DEFAULT, TrafficConfig
from roadstats.functions.clean import build_fact
from roadstats.operators.marts import day_cells, mart_groups, mart_rows, marts_of_groups
from roadstats.session import stored
from roadstats.sources import warehouse as store


def deliveries_in_order(redeliveries: DataFrame, cfg: TrafficConfig = DEFAULT) -> Iterator[tuple[str, DataFrame]]:
    """Each delivery's id and fact rows, in the order of its last file, then of its id."""
    arrived = redeliveries.groupBy("delivery_id").agg(F.max("arrived_at").alias("at"))
    for row in arrived.orderBy("at", "delivery_id").collect():
        yield row.delivery_id, build_fact(redeliveries.where(F.col("delivery_id") == row.delivery_id), cfg)


CELLS = (
    "dt string, block_id string, hour int, is_weekend boolean, n long, s_speed double, c_speed long, "
    "s_exp double, c_exp long, max_exponent double, min_exponent double"
)


class CurrentMarts:
    """The six marts, kept current with the cells at `cells_path`: one row per day, block and
    hour.

    A delivery replaces the cells of its days. The marts are then added up from cells, so
    after the first build no fact row of another day is read. Nothing else is remembered:
    another program can go on with the same folder.
    """

    def __init__(self, spark: SparkSession, cells_path: str, warehouse_dir: str):
        self.spark, self.path, self.warehouse_dir = spark, cells_path, warehouse_dir

    def build(self, fact: DataFrame) -> DataFrame:
        """Build cells and marts anew from all fact rows; returns the marts' groups."""
        store.write_fact(day_cells(fact), self.path)
        return self._publish()

    def apply(self, delivered: DataFrame) -> DataFrame:
        """Bring the marts up to date with the fact rows of a delivery; returns their groups.
        Applying the latest delivery again changes nothing."""
        store.reload_fact_days(day_cells(delivered), self.path)
        return self._publish()

    def _publish(self) -> DataFrame:
        groups = mart_groups(self.spark.read.schema(CELLS).parquet(self.path))
        store.replace_marts(self.spark, marts_of_groups(groups), self.warehouse_dir)
        return groups


def marts_by_delivery(spark: SparkSession, fact: DataFrame, redeliveries: DataFrame, warehouse_dir: str) -> DataFrame:
    """The rows of all marts before any delivery (version 0) and after each one."""
    marts = CurrentMarts(spark, store.new_version(warehouse_dir, "mart_cells"), warehouse_dir)
    versions = [marts.build(fact), *(marts.apply(delivered) for _, delivered in deliveries_in_order(redeliveries))]
    rows = [mart_rows(groups).select(F.lit(version).alias("version"), "*") for version, groups in enumerate(versions)]
    return reduce(DataFrame.unionByName, rows)


def _of_days(days: list[str | None]) -> Column:
    """A filter on the partition column, so that only these days are read."""
    known = F.col("dt").isin([d for d in days if d is not None])
    return known | F.col("dt").isNull() if None in days else known


def guarded_reload(spark: SparkSession, redeliveries: DataFrame, fact_path: str, quarantine: str, least_share: float = 0.5) -> DataFrame:
    """Load each delivery's days into the fact table at `fact_path`, unless they are too thin.

    A day is loaded if the delivery has at least `least_share` of the rows that the table has
    for it; else its rows go to `quarantine` (by delivery and day) and the table's stay.
    Returns one row per delivery and day: delivery_id, dt, delivered_rows, current_rows,
    lost_blocks (blocks that the table has on that day and the delivery lacks) and loaded.
    """
    report = None
    for delivery, delivered in deliveries_in_order(redeliveries):
        new = stored(delivered.groupBy("dt", "block_id").agg(F.count("*").alias("delivered")))
        days = [r.dt for r in new.select("dt").distinct().collect()]
        held = store.read_fact(spark, fact_path).where(_of_days(days)).groupBy("dt", "block_id").agg(F.count("*").alias("current"))
        # Stacked rather than joined, so that days without a date meet as well.
        both = new.unionByName(held, allowMissingColumns=True).groupBy("dt", "block_id").agg(F.sum("delivered").alias("delivered"), F.sum("current").alias("current"))
        judged = stored(
            both.groupBy("dt")
            .agg(
                F.coalesce(F.sum("delivered"), F.lit(0)).alias("delivered_rows"),
                F.coalesce(F.sum("current"), F.lit(0)).alias("current_rows"),
                F.count_if(F.col("delivered").isNull()).alias("lost_blocks"),
            )
            .select(F.lit(delivery).alias("delivery_id"), "*", (F.col("delivered_rows") >= least_share * F.col("current_rows")).alias("loaded"))
        )
        loaded = [r.dt for r in judged.where("loaded").select("dt").collect()]
        thin = [d for d in days if d not in loaded]
        if loaded:
            store.reload_fact_days(delivered.where(_of_days(loaded)), fact_path)
        if thin:
            delivered.where(_of_days(thin)).write.partitionBy("dt").parquet(os.path.join(quarantine, f"delivery_id={delivery}"))
        report = judged if report is None else report.unionByName(judged)
    return report if report is not None else spark.createDataFrame([], GUARD_REPORT)


GUARD_REPORT = "delivery_id string, dt string, delivered_rows long, current_rows long, lost_blocks long, loaded boolean"


def last_loaded_before(loaded: DataFrame, delivered: DataFrame) -> DataFrame:
    """`delivered` fact rows with the block's last loaded reading before each one.

    Added are previous_time, the latest time strictly before `event_time` at which the block
    has a loaded row, and previous_speed and previous_exponent, the means over its loaded rows
    at that time. All are null if there is none, or if a delivered row has no time.

    Times are compared within a block's day, so that a busy block is spread over its days;
    where the day has nothing earlier, the last time of an earlier day counts. Loaded rows are
    moved only for delivered days, and at the times found.
    """
    timed = loaded.where("event_time is not null")
    days = stored(delivered.select("dt").distinct())
    times = timed.join(days, "dt").select("block_id", "dt", "event_time").distinct()
    # At equal times the delivered row comes first, so that it does not see the loaded one.
    row = F.struct(*delivered.columns)
    both = delivered.select("block_id", "dt", "event_time", row.alias("row"), F.lit(None).cast("timestamp_ntz").alias("loaded_at")).unionByName(
        times.withColumn("loaded_at", F.col("event_time")), allowMissingColumns=True
    )
    earlier = Window.partitionBy("block_id", "dt").orderBy("event_time", F.col("loaded_at").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    same_day = both.withColumn("same_day", F.last("loaded_at", ignorenulls=True).over(earlier)).where("row is not null")

    last_times = timed.groupBy("block_id", "dt").agg(F.max("event_time").alias("last_time"))
    asked = delivered.select("block_id", "dt").where("dt is not null").distinct()
    before = Window.partitionBy("block_id").orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    by_day = last_times.unionByName(asked, allowMissingColumns=True).groupBy("block_id", "dt").agg(F.max("last_time").alias("last_time"))
    carried = stored(by_day.withColumn("day_before", F.last("last_time", ignorenulls=True).over(before)).select("block_id", "dt", "day_before"))
    found = stored(
        same_day.join(carried, ["block_id", "dt"], "left").select("row", "block_id", F.coalesce("same_day", "day_before").alias("previous_time"))
    )
    wanted = stored(found.where("previous_time is not null").select("block_id", F.col("previous_time").alias("event_time")).distinct())
    means = timed.join(wanted, ["block_id", "event_time"]).groupBy("block_id", F.col("event_time").alias("previous_time")).agg(
        F.avg("speed").alias("previous_speed"), F.avg("exponent").alias("previous_exponent")
    )
    return found.join(means, ["block_id", "previous_time"], "left").select("row.*", "previous_time", "previous_speed", "previous_exponent")
