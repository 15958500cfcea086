"""One row per day with what the scanner, the collectors and the lake did."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions.parse import utc_date


def per_day(rows: DataFrame, time: str, name: str, counted: Column | None = None) -> DataFrame:
    """(day, name, n): rows, or different values of ``counted``, per UTC date of ``time``."""
    number = F.count(F.lit(1)) if counted is None else F.count_distinct(counted)
    return (rows.filter(F.col(time).isNotNull()).groupBy(utc_date(F.col(time)).alias("day")).agg(number.alias("n"))
            .select("day", F.lit(name).alias("name"), "n"))


def daily_report(counts: list[DataFrame], names: list[str]) -> DataFrame:
    """The ``per_day`` counts side by side, from the first to the last day with any; 0 where nothing happened.

    Each count is one row per day by then, so the calendar and the join are small.
    """
    found = reduce(DataFrame.unionByName, counts)
    sums = found.groupBy("day").agg(*[F.sum(F.when(F.col("name") == n, F.col("n"))).alias(n) for n in names])
    days = found.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first IS NOT NULL")
    return (days.select(F.explode(F.sequence("first", "last")).alias("day")).join(sums, "day", "left")
            .select("day", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names]))
