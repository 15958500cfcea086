"""Calendar (date) dimension: one row per day with 29 descriptive columns.

Conventions kept from the original PostgreSQL dimension: day_of_week is ISO
(Monday = 1); day_name and month_name are blank-padded to 9 characters;
year_actual, first_day_of_year and last_day_of_year use the ISO week-based
year, so near New Year a date can fall outside its own year bounds;
week_of_year_iso combines the calendar year with the ISO week number;
mmddyyyy is padded to 10 characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default span: 1970-01-01 to 2049-12-31 (29,220 days).
START = "1970-01-01"
DAYS = 29220

DAY_NAME_WIDTH = 9


def iso_dow(d: Column) -> Column:
    """ISO day of week, Monday = 1 ... Sunday = 7."""
    return (F.weekday(d) + 1).cast("int")


def day_name(d: Column) -> Column:
    """Full English weekday name, right-padded with blanks to 9 characters."""
    return F.rpad(F.date_format(d, "EEEE"), DAY_NAME_WIDTH, " ")


def is_weekend(d: Column) -> Column:
    return iso_dow(d).isin(6, 7)


def _iso_year(d: Column) -> Column:
    # The ISO week-based year is the calendar year of the week's Thursday.
    return F.year(F.date_add(d, 4 - iso_dow(d)))


def _day_suffix(d: Column) -> Column:
    day = F.dayofmonth(d)
    suffix = (F.when((day % 100).between(11, 13), "th")
              .when(day % 10 == 1, "st").when(day % 10 == 2, "nd")
              .when(day % 10 == 3, "rd").otherwise("th"))
    return F.concat(day.cast("string"), suffix)


def date_columns(d: Column) -> list[Column]:
    """The 29 dimension columns for a date column ``d``."""
    dow = iso_dow(d)
    iy = _iso_year(d)
    q_start = F.trunc(d, "quarter")
    return [
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_dim_id"),
        d.alias("date_actual"),
        (F.unix_date(d).cast("long") * F.lit(86400).cast("long")).alias("epoch"),
        _day_suffix(d).alias("day_suffix"),
        day_name(d).alias("day_name"),
        dow.alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.datediff(d, q_start) + 1).alias("day_of_quarter"),
        F.dayofyear(d).alias("day_of_year"),
        (F.floor((F.dayofmonth(d) - 1) / 7) + 1).cast("int").alias("week_of_month"),
        F.weekofyear(d).alias("week_of_year"),
        F.format_string("%04d-W%02d-%d", F.year(d), F.weekofyear(d), dow).alias("week_of_year_iso"),
        F.month(d).alias("month_actual"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_abbreviated"),
        F.quarter(d).alias("quarter_actual"),
        F.element_at(F.array(*[F.lit(x) for x in ("First", "Second", "Third", "Fourth")]),
                     F.quarter(d)).alias("quarter_name"),
        iy.alias("year_actual"),
        F.date_add(d, 1 - dow).alias("first_day_of_week"),
        F.date_add(d, 7 - dow).alias("last_day_of_week"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        q_start.alias("first_day_of_quarter"),
        F.last_day(F.add_months(q_start, 2)).alias("last_day_of_quarter"),
        F.make_date(iy, F.lit(1), F.lit(1)).alias("first_day_of_year"),
        F.make_date(iy, F.lit(12), F.lit(31)).alias("last_day_of_year"),
        F.date_format(d, "MMyyyy").alias("mmyyyy"),
        F.rpad(F.date_format(d, "MMddyyyy"), 10, " ").alias("mmddyyyy"),
        dow.isin(6, 7).alias("weekend_indr"),
    ]


def date_dimension(spark: SparkSession, start: str = START, days: int = DAYS) -> DataFrame:
    """One row per day from ``start`` for ``days`` days, sorted by date_dim_id."""
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return spark.range(days).select(*date_columns(d)).orderBy("date_dim_id")
