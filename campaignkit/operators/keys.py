"""Dense sequential ids in a global order, without a single-partition step.

Rows are range-partitioned and sorted by the order columns, then
checkpointed to the shared checkpoint folder: from then on every partition
has fixed contents, so the per-partition counts and the row positions agree
even when tasks rerun after an executor is lost. Each row's id is the base,
plus the rows in earlier partitions (a running sum over one row per
partition, broadcast), plus its position in its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignkit.session import checkpointed

# Position bits that monotonically_increasing_id keeps below the partition index.
_POSITION_BITS = 33


def assign_sequential_ids(df: DataFrame, order: list[str], base: Column, id_col: str = "id") -> DataFrame:
    """Add ``id_col`` = base + k for the k-th row (1-based) in ``order``.

    ``order`` must be unique per row for the result to be repeatable. ``base``
    may be a literal or a scalar subquery (for example the largest existing id).
    """
    ordered = checkpointed(df.repartitionByRange(*order).sortWithinPartitions(*order))
    pid = F.spark_partition_id()
    positioned = ordered.select(
        "*", pid.alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), _POSITION_BITS)).alias("_pos"))
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the partition count bounds the broadcast side.
    starts = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"))
    numbered = positioned.join(F.broadcast(starts), "_part")
    new_id = (base.cast("bigint") + F.col("_start") + F.col("_pos") + F.lit(1)).alias(id_col)
    return numbered.select(*df.columns, new_id)
