"""Times in which a street's sensor fell silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstats.functions.clean import seconds_between, with_fact_rows
from roadstats.session import stored


def silences(fact: DataFrame) -> DataFrame:
    """Each time a block reported, with the time of its next report (null after the last).

    Neighbours are found within a block's day; a day's last report is followed by the first of
    its next day with any. So a busy block is spread over its days.
    """
    timed = fact.where("event_time is not null").select("block_id", "dt", "event_time")
    following = F.lead("event_time").over(Window.partitionBy("block_id", "dt").orderBy("event_time"))
    days = timed.groupBy("block_id", "dt").agg(F.min("event_time").alias("first"))
    next_day = stored(days.select("block_id", "dt", F.lead("first").over(Window.partitionBy("block_id").orderBy("dt")).alias("next_day")))
    paired = timed.withColumn("following", following).join(next_day, ["block_id", "dt"])
    pairs = paired.select("block_id", F.col("event_time").alias("last_seen"), F.coalesce("following", "next_day").alias("seen_again"))
    # Repeated rows are followed by themselves but for the last of them.
    return pairs.where("seen_again is null or seen_again > last_seen")


def sensor_outages(fact: DataFrame, first: str = "2025-03-01", last: str = "2025-11-30", times: int = 10) -> DataFrame:
    """Silences more than `times` as long as is usual for the block, on the days from `first`
    to `last`: block_id, last_seen, seen_again, silent_seconds, usual_seconds.

    What is usual is the median of the block's silences. After its last report a block is
    silent until the end of the last day; that silence can be an outage but doesn't count for the
    median, and a block that reported only once has none.
    """
    found = stored(silences(fact.where(F.col("dt").between(first, last))))
    end = F.date_add(F.lit(last).cast("date"), 1).cast("timestamp_ntz")
    lasting = found.withColumn("silent_seconds", seconds_between(F.col("last_seen"), F.coalesce("seen_again", end)))
    # Stored, so that Spark knows how small it is and leaves a busy block's silences where they are.
    usual = stored(
        lasting.where("seen_again is not null")
        .groupBy("block_id")
        .agg(F.expr("cast(percentile_disc(0.5) WITHIN GROUP (ORDER BY silent_seconds) AS bigint)").alias("usual_seconds"))
    )
    return lasting.join(usual, "block_id").where(F.col("silent_seconds") > times * F.col("usual_seconds")).select(
        "block_id", "last_seen", "seen_again", "silent_seconds", "usual_seconds"
    )


SENSOR_OUTAGES_SQL = with_fact_rows(
    ", times AS (SELECT DISTINCT block_id, event_time FROM fact WHERE dt BETWEEN '2025-03-01' AND '2025-11-30'), "
    "gaps AS (SELECT block_id, event_time AS last_seen, lead(event_time) OVER (PARTITION BY block_id ORDER BY event_time) AS seen_again FROM times), "
    "usual AS (SELECT block_id, CAST(quantile_disc(date_diff('second', last_seen, seen_again), 0.5) AS BIGINT) AS usual_seconds "
    "FROM gaps WHERE seen_again IS NOT NULL GROUP BY 1) "
    "SELECT block_id, last_seen, seen_again, date_diff('second', last_seen, coalesce(seen_again, TIMESTAMP '2025-12-01')) AS silent_seconds, usual_seconds "
    "FROM gaps JOIN usual USING (block_id) WHERE silent_seconds > 10 * usual_seconds"
)
