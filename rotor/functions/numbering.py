"""Row numbers over whole tables and large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, order: Sequence[str | Column], within: Sequence[str] = (), name: str = "row_no", size: str = "group_size") -> DataFrame:
    """Number the rows of each group of `within` from 0 in `order`, and add the group's size.

    A window over a group would bring it into one task. Here rows are dealt to parts by
    ranges of group and order, and a row's number is its place within its part plus what
    earlier parts hold of its group. The dealt rows are written to the checkpoint folder,
    since the ranges need not come out alike when a lost part is computed again. Rows that
    are equal in `order` are numbered in any order. Null keys form a group."""
    keys = [F.col(k).asc() if isinstance(k, str) else k for k in (*within, *order)]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_id", 33).alias("_part")
    held = placed.groupBy(*[F.col(k).alias(f"_{k}") for k in within], part).agg(F.min("_id").alias("_first"), F.count("*").alias("_held"))
    group = Window.partitionBy(*[f"_{k}" for k in within])
    before = F.sum("_held").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    held = held.select("*", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_held").over(group).alias(size))
    same = F.shiftright("_id", 33) == F.col("_part")
    for key in within:
        same &= F.col(key).eqNullSafe(F.col(f"_{key}"))
    return placed.join(held, same).select(*rows.columns, (F.col("_id") - F.col("_first") + F.col("_before")).alias(name), size)
