"""Positions and running totals in a global sort order, computed in parallel.

A window without a partition key would move every row into one task.
Instead the rows are range-partitioned on the sort key and sorted within
each partition; each row's local index (or running total) is taken, the
result is stored so partition contents are fixed, and a prefix sum
over the per-partition totals (one row per partition, a proven bound) turns
local values into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import store_table

_PART = "__order_part"
_LOCAL = "__order_local"
_OFFSET = "__order_offset"


def with_dense_order(df: DataFrame, order_by: Sequence[Column | str], name: str) -> DataFrame:
    """Add ``name``: the row's 1-based position in ``order_by`` order.

    The sort key should be unique; equal keys get distinct positions in an
    unspecified order.
    """
    ranged = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33))
    )
    stored = store_table(ranged)
    counts = stored.groupBy(_PART).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(_OFFSET))
    return (
        stored.join(F.broadcast(offsets), _PART)
        .withColumn(name, F.col(_OFFSET) + F.col(_LOCAL) + 1)
        .drop(_PART, _LOCAL, _OFFSET)
    )


def with_prefix_sum(df: DataFrame, order_by: Sequence[str], weight: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows before this one in
    ``order_by`` order (0 for the first row). The sort key must be unique."""
    ranged = df.repartitionByRange(*order_by).withColumn(_PART, F.spark_partition_id())
    stored = store_table(ranged)
    within = Window.partitionBy(_PART).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    local = stored.withColumn(_LOCAL, F.coalesce(F.sum(weight).over(within), F.lit(0)))
    totals = stored.groupBy(_PART).agg(F.sum(weight).alias("n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PART, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(_OFFSET))
    return (
        local.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL)).cast("long"))
        .drop(_PART, _LOCAL, _OFFSET)
    )
