"""Exact quantiles of large groups without holding a group in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, keys: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Per group its size ``n`` and, named by ``percents``, the values at rank ``ceil(percent / 100 * n)``.

    Equal values are counted first.  Sums over whole-number steps of the value
    then tell which step holds a wanted rank, and only the values of that step
    are put in order, so a hot group's values are spread over its steps.
    Keys must not be null; null values are ignored.
    """
    step = [*keys, "_step"]
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")).withColumn(
        "_step", F.floor(value))
    whole = Window.partitionBy(*keys)
    sums = counted.groupBy(*step).agg(F.sum("_c").alias("_size")).withColumn(
        "n", F.sum("_size").over(whole)).withColumn("_upto", F.sum("_size").over(whole.orderBy("_step")))
    before = F.col("_upto") - F.col("_size")
    ranks = {name: F.expr(f"(n * {percent} + 99) div 100") for name, percent in percents.items()}
    holds = F.lit(False)
    for rank in ranks.values():
        holds = holds | ((before < rank) & (rank <= F.col("_upto")))
    inside = Window.partitionBy(*step).orderBy(value)
    placed = counted.join(sums.where(holds), step).withColumn("_at", before + F.sum("_c").over(inside))
    return placed.groupBy(*keys).agg(
        F.first("n").alias("n"), *[F.min(F.when(F.col("_at") >= rank, F.col(value))).alias(name) for name, rank in ranks.items()])
