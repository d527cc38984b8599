"""Global ordinals and exact per-group quantiles without a single-task window.

An unpartitioned ``row_number()`` window sends every row to one task.
Here rows are range-partitioned on the ordering columns and sorted within
partitions; ``monotonically_increasing_id`` then carries each row's
partition and local position.  Per-partition counts (one row per
partition, a bounded table) turn those into global positions.

The tagged rows are used twice (to count each range and to number its
rows), and the two uses do not share one exchange because the counting
side is pruned to fewer columns.  By default the tagged rows are
therefore checkpointed to the shared checkpoint folder: the input (for
feed records, JSON parsing) and the range shuffle run once, and the
positions stay fixed if a task is recomputed after an executor loss.
With ``checkpoint=False`` the input is evaluated twice; positions still
agree when the order is total and the input deterministic, because range
bounds come from a seeded sample and every range is sorted by the full
order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.session import checkpoint_base

_LOCAL_BITS = 33


def global_ordinal(df: DataFrame, order: Sequence[Column], name: str = "ordinal",
                   partitions: int | None = None, checkpoint: bool = True) -> DataFrame:
    """Add a 1-based position of each row in ``order`` (which must be total).

    By default the rows are cut into as many ranges as the shuffle-partition
    setting, which a cluster sizes to its input (about input bytes / 256 MB).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    if checkpoint:
        checkpoint_base(spark)
        tagged = tagged.checkpoint(eager=True)
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"),
    ).fillna(0, subset=["_off"])
    return (
        tagged.withColumn("_pid", pid).withColumn("_local", local)
        .join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_off") + F.col("_local") + F.lit(1))
        .drop("_mid", "_pid", "_local", "_off")
    )


def exact_group_quantiles(df: DataFrame, group: Sequence[str], value: str,
                          qs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Per group: count and quantiles of ``value`` with linear interpolation.

    The q-quantile of sorted values v0..v(m-1) lies at position q*(m-1),
    interpolated between its two neighbours.  Rows are globally numbered in
    (group, value) order, so a group's k-th smallest value is the row at
    ordinal first + k.  Only the needed ordinals (two per group and q) are
    joined back, on the unique ordinal: a group holding most of the rows
    neither meets one task in a join nor in a sort.
    """
    group = list(group)
    vals = df.select(*group, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    order = [F.col(g).asc_nulls_first() for g in group] + [F.col("_v")]
    numbered = global_ordinal(vals, order, "_ord")
    firsts = numbered.groupBy(*group).agg(F.min("_ord").alias("_first"),
                                          F.count(F.lit(1)).alias("records"))
    wanted = []
    for i, q in enumerate(qs):
        pos = F.lit(float(q)) * (F.col("records") - 1)
        wanted.append(F.struct(F.lit(i).alias("qi"), F.floor(pos).alias("lo"),
                               F.ceil(pos).alias("hi"), (pos - F.floor(pos)).alias("frac")))
    needs = firsts.select(*group, "_first", F.explode(F.array(*wanted)).alias("w"))
    ends = needs.select(
        *group, "w.qi", "w.frac",
        F.explode(F.array(
            F.struct(F.lit(0).alias("side"), (F.col("_first") + F.col("w.lo")).alias("_ord")),
            F.struct(F.lit(1).alias("side"), (F.col("_first") + F.col("w.hi")).alias("_ord")),
        )).alias("e"),
    ).select(*group, "qi", "frac", "e.side", "e._ord")
    picked = ends.join(numbered.select("_ord", "_v"), "_ord").groupBy(*group, "qi").agg(
        F.max(F.when(F.col("side") == 0, F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("side") == 1, F.col("_v"))).alias("_vhi"),
        F.first("frac").alias("frac"),
    ).select(*group, "qi", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("frac"))
             .alias("_q"))
    pivoted = picked.groupBy(*group).agg(*[
        F.max(F.when(F.col("qi") == i, F.col("_q"))).alias(label) for i, label in enumerate(names)
    ])
    return firsts.select(*group, "records").join(pivoted, group, "left")
