"""Running totals within groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, groups: list[str], part: Column, order: list[str], amount: Column, name: str) -> DataFrame:
    """Adds `name`, the sum of `amount` over the rows before each one in its group.

    Rows are in the order of `part`, a number with a bounded count of values, then of `order`.
    Sums within the parts run side by side; the parts' totals are summed in a table that has a row
    for each group and part.  Groups may be null.
    """
    keyed = df.withColumn("_part", part).withColumn("_amount", amount)
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    keyed = keyed.withColumn("_group", F.xxhash64(*[F.struct(F.col(g).isNull(), F.col(g)) for g in groups]))
    totals = keyed.groupBy("_group", "_part").agg(F.sum("_amount").alias("_sum"))
    totals = totals.select("_group", "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_group", "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = keyed.withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
    return summed.join(totals, ["_group", "_part"]).withColumn(name, F.col("_before") + F.col("_inside")).drop(
        "_group", "_part", "_amount", "_before", "_inside"
    )
