"""Groups of streets with similar daily congestion curves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.session import stored

Profile = list[float]


def daily_profiles(fact: DataFrame) -> DataFrame:
    """One row per block: its mean index in each hour of day, or its mean over all readings
    where an hour has none."""
    valued = fact.where("exponent is not null")
    of_hours = [F.avg(F.when(F.col("hour") == h, F.col("exponent"))).alias(f"h{h}") for h in range(24)]
    means = valued.groupBy("block_id").agg(F.avg("exponent").alias("mean"), *of_hours)
    return means.select("block_id", F.array(*[F.coalesce(f"h{h}", "mean") for h in range(24)]).alias("profile"))


def _distance(centre: Profile) -> Column:
    squares = [(F.get("profile", F.lit(h)) - F.lit(x)) ** 2 for h, x in enumerate(centre)]
    return F.sqrt(sum(squares[1:], squares[0]))


def _distances(centres: list[Profile]) -> Column:
    return F.array(*map(_distance, centres))


def _spread_centres(profiles: DataFrame, groups: int, centres: list[Profile]) -> list[Profile]:
    """`centres` and further profiles, each as far as possible from those before, up to `groups`;
    fewer if there are no more different ones."""
    while len(centres) < groups:
        nearest = F.array_min(_distances(centres)) if centres else F.lit(1.0)
        row = profiles.select("block_id", "profile", nearest.alias("far")).orderBy(F.desc("far"), "block_id").first()
        if row is None or row.far == 0:
            break
        centres = [*centres, row.profile]
    return centres


def street_profile_groups(fact: DataFrame, groups: int = 4, tolerance: float = 0.001) -> DataFrame:
    """Each block's group and the distance of its profile from the group's centre.

    Blocks go to the nearest centre and centres move to the mean of their blocks, until no
    block is nearer to another group's centre by more than `tolerance`. Only centres pass
    through the program; a group that loses all blocks restarts with the block that is farthest
    from all centres.
    """
    profiles = stored(daily_profiles(fact))
    centres = _spread_centres(profiles, groups, [])
    if not centres:
        return profiles.select("block_id", F.lit(1).alias("group_no"), F.lit(0.0).alias("distance"))
    while True:
        distances = _distances(centres)
        # Written, since the next centres would otherwise change the assignment as well.
        placed = stored(profiles.select("block_id", "profile", F.array_position(distances, F.array_min(distances)).cast("int").alias("group_no")))
        means = placed.groupBy("group_no").agg(F.array(*[F.avg(F.get("profile", F.lit(h))) for h in range(24)]).alias("centre"))
        moved = {row.group_no: row.centre for row in means.collect()}
        if len(moved) < len(centres):
            centres = _spread_centres(profiles, len(centres), list(moved.values()))
            continue
        centres = [moved[g] for g in sorted(moved)]
        own = F.get(_distances(centres), F.col("group_no") - 1)
        report = placed.select("block_id", "group_no", own.alias("distance"), (own - F.array_min(_distances(centres))).alias("excess"))
        if report.agg(F.max("excess")).first()[0] <= tolerance:
            return report.drop("excess")
