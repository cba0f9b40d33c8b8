"""Shared aggregate expressions and distributed helpers used by the reports.

Everything is a built-in Spark expression, so aggregates run as partial (map-side) plus
final hash aggregation and only per-group partial results cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstats.session import stored

# Counts enter percentages as decimal(18,0): narrow enough that Spark keeps 16 decimals in the
# quotient (wider operands make it cut the quotient to 6 decimals, and rounding that again can
# round up a value such as 0.4433497 to 0.4434).
_COUNT = "decimal(18,0)"


def round_half_up(value: Column | str, scale: int = 2) -> Column:
    """Round a double half up on its decimal value.

    A mean whose exact value ends in 5 (58.905) can come out of a floating-point sum as
    58.90499999999; settling the value at 10 decimals first rounds it as the exact decimal
    would, without the cost of decimal aggregation.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.round(F.round(v, 10), scale)


def rounded_mean(value: Column | str, scale: int = 2) -> Column:
    """Mean of the non-null values, rounded half up; NULL when there are none."""
    return round_half_up(F.avg(value), scale)


def percent(part: Column, whole: Column, scale: int = 2) -> Column:
    """`part * 100 / whole` in exact decimal arithmetic, rounded half up, as a double.

    NULL when `whole` is 0 or NULL, instead of an ANSI division error.
    """
    ratio = F.try_divide(part.cast(_COUNT) * F.lit(100).cast("decimal(3,0)"), whole.cast(_COUNT))
    return F.round(ratio, scale).cast("double")


def rate(cond: Column, scale: int = 2) -> Column:
    """Share of the group's rows (NULLs in the denominator) where `cond` holds, in percent."""
    return percent(F.count_if(cond), F.count(F.lit(1)), scale)


def mean_where(cond: Column, value: Column | str, scale: int = 2) -> Column:
    """Rounded mean of `value` over the rows where `cond` holds."""
    v = F.col(value) if isinstance(value, str) else value
    return round_half_up(F.avg(F.when(cond, v)), scale)


def share_of_total(count_col: str = "record_count", scale: int = 2) -> Column:
    """Share of a grouped count in the total of all groups.

    The total comes from a window over the already-aggregated rows (one row per group), so
    the base table is scanned once instead of once more for a scalar subquery.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return percent(F.col(count_col), total, scale)


def pearson(x: Column | str, y: Column | str, scale: int = 4) -> Column:
    """Pearson correlation over pairs where both values are non-null, rounded half up.

    NULL with fewer than two pairs or a constant side, where `corr` would divide by zero.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return round_half_up(r, scale)


def bin_index(value: Column, edges: Sequence[float], closed: str = "left") -> Column:
    """0-based bin number of `value`; the bin number also gives the presentation order.

    With closed='left' bins are [lo, hi) and the last takes everything from the last edge up;
    with closed='right' bins are (lo, hi] and the last also takes NULL.
    """
    expr = None
    for i, edge in enumerate(edges):
        cond = value < edge if closed == "left" else value <= edge
        expr = (F.when if expr is None else expr.when)(cond, F.lit(i))
    return expr.otherwise(F.lit(len(edges)))


def running_sum(
    df: DataFrame,
    value: Column,
    out: str,
    order: Sequence[Column],
    partition: Sequence[str] = (),
    num_partitions: int | None = None,
    total_out: str | None = None,
) -> DataFrame:
    """Add `out`, the running total of `value` in `order` within each `partition` group
    (and `total_out`, the group's whole total, when given).

    The rows are range-partitioned on (partition, order), so no task holds more than one
    range even when a single group (or the whole table) is large. Per-range totals (a table
    of ranges x groups) give each range its starting offset. The range-partitioned frame is
    stored so that both uses see the same assignment of rows to ranges.
    `order` must be a total order within a group for the result to be deterministic.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(
        df.withColumn("_rs_v", value)
        .repartitionByRange(n, *[F.col(c) for c in partition], *order)
        .withColumn("_rs_pid", F.spark_partition_id())
    )
    sums = ranged.groupBy("_rs_pid", *partition).agg(F.sum("_rs_v").alias("_rs_part"))
    before = Window.partitionBy(*partition).orderBy("_rs_pid").rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum("_rs_part").over(Window.partitionBy(*partition)).alias(total_out)] if total_out else []
    offsets = sums.select(
        "_rs_pid", *partition, F.coalesce(F.sum("_rs_part").over(before), F.lit(0)).alias("_rs_off"), *extra
    )
    within = (
        Window.partitionBy("_rs_pid", *partition)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        ranged.join(offsets, ["_rs_pid", *partition])
        .withColumn(out, F.col("_rs_off") + F.sum("_rs_v").over(within))
        .drop("_rs_v", "_rs_pid", "_rs_off")
    )


def dense_row_number(
    df: DataFrame, out: str, order: Sequence[Column], partition: Sequence[str] = ()
) -> DataFrame:
    """Distinct ranks 1..n in `order` within each partition group, without gaps.

    Equivalent to `row_number()` over a window, but the rows of one group are spread over
    many tasks (see `running_sum`), so it also holds for an unpartitioned ranking.
    """
    ranked = running_sum(df, F.lit(1), out, order, partition)
    return ranked.withColumn(out, F.col(out).cast("int"))


def exact_quantiles(
    df: DataFrame,
    value: str,
    quantiles: dict[str, float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Exact lower nearest-rank quantiles of `value` per group.

    For quantile q the result is the smallest v such that at least q * n of the group's
    n non-null values are at most v. Rows are first counted per distinct (group, value)
    with map-side combining, then a distributed running total over the distinct values
    finds the first value reaching each rank.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group_cols, value)
        .agg(F.count(F.lit(1)).alias("_q_c"))
    )
    cum = running_sum(counts, F.col("_q_c"), "_q_cum", [F.col(value)], group_cols, total_out="_q_n")
    picks = []
    for name, q in quantiles.items():
        need = F.ceil(F.col("_q_n").cast("decimal(20,0)") * F.lit(Decimal(str(q))))
        picks.append(F.min(F.when(F.col("_q_cum") >= need, F.col(value))).alias(name))
    return cum.groupBy(*group_cols).agg(*picks)


def approx_quantiles(value: str, quantiles: Sequence[float], accuracy: int) -> Column:
    """One mergeable sketch answering several quantiles at once (an array column)."""
    return F.percentile_approx(value, list(quantiles), accuracy)



def distinct_count_row(df: DataFrame, column: str, out: str) -> DataFrame:
    """One row holding the exact number of distinct non-null `column` values.

    Kept out of the main aggregate on purpose: a distinct count next to other aggregates makes
    Spark group every partial result (percentile sketches included) by `column` first.
    """
    return df.where(F.col(column).isNotNull()).select(column).distinct().agg(F.count(F.lit(1)).alias(out))


def merge_single_rows(*frames: DataFrame) -> DataFrame:
    """Merge one-row results with disjoint columns into a single row, without a join.

    The rows are stacked (missing columns as NULL) and each column keeps its one non-null
    value; a column that is NULL in its own row stays NULL. The final aggregate sees one row
    per frame, so it costs nothing whatever the frames were computed from. Fixed-width
    columns take `max`; strings, arrays and structs take the single element of their
    `collect_list` (NULLs skipped), which keeps the merge a hash aggregation.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    fixed = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)
    picks = []
    for field in stacked.schema.fields:
        if isinstance(field.dataType, fixed):
            picks.append(F.max(field.name).alias(field.name))
        else:
            picks.append(F.get(F.collect_list(field.name), 0).alias(field.name))
    return stacked.agg(*picks)
