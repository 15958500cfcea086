"""Writing the calendar dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.operators.dates import DAYS, START, date_dimension
from gavel.plans.common import output_dir, write_table


def write_date_dimension(spark: SparkSession, out_dir: str | None = None, start: str = START,
                         days: int = DAYS) -> DataFrame:
    """Write the calendar dimension (one row per day, 29 columns) as a table and return it.

    The table has a fixed size (29,220 rows by default), so joins may broadcast it.
    """
    out = output_dir(spark, "date_dimension", out_dir)
    return write_table(date_dimension(spark, start, days), f"{out}/d_date")
