"""Running sums over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small
from tessera.session import materialize


def running_sums(df: DataFrame, groups: list[str], order: Column, values: list[str]) -> DataFrame:
    """Replace ``values`` by their sums over the rows of the group up to this one, by ``order``.

    Rows are dealt out by ranges of (group, order), so a large group spreads over many
    tasks; the sums of a group's earlier ranges are added to those within the range. No
    two rows of a group share a place in the order. NULL values count as 0.
    """
    dealt = materialize(df.repartitionByRange(*groups, order).withColumn("_range", F.spark_partition_id()))
    parts = dealt.groupBy(*groups, "_range").agg(*(F.sum(v).alias(f"_{v}") for v in values))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(*groups, "_range", *(F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}") for v in values))
    within = Window.partitionBy(*groups, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = dealt.withColumns({v: F.coalesce(F.sum(v).over(within), F.lit(0)) for v in values})
    return (summed.join(broadcast_if_small(before), [*groups, "_range"])
            .withColumns({v: F.col(v) + F.col(f"_{v}") for v in values}).select(*df.columns))
