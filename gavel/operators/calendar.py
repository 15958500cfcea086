"""Bid activity per calendar day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.parse import utc_date
from gavel.operators.dates import day_name, is_weekend


def bids_by_calendar_day(bids: DataFrame) -> DataFrame:
    """Per UTC date: bids, active auctions and distinct bidders, with day name and weekend flag.

    A bid is one (auction_id, price) with its earliest retrieval_time; its
    bidder is the earliest row's (lowest by code point on ties).
    """
    first = (bids.groupBy("auction_id", "price")
             .agg(F.min(F.struct("retrieval_time", "bidder")).alias("f"))
             .select("auction_id", F.col("f.retrieval_time").alias("t"), F.col("f.bidder").alias("bidder")))
    dated = first.withColumn("date_actual", utc_date(F.col("t")))
    # Distinct counts as two-level aggregations: de-duplicate (date, value)
    # pairs with a partial aggregate, then count per date.
    bids_per_day = dated.groupBy("date_actual").agg(F.count(F.lit(1)).alias("bids"))
    auctions = (dated.select("date_actual", "auction_id").distinct()
                .groupBy("date_actual").agg(F.count(F.lit(1)).alias("active_auctions")))
    bidders = (dated.select("date_actual", "bidder").distinct()
               .groupBy("date_actual").agg(F.count(F.lit(1)).alias("bidders")))
    d = F.col("date_actual")
    return (bids_per_day.join(auctions, "date_actual").join(bidders, "date_actual")
            .select(d, day_name(d).alias("day_name"), is_weekend(d).alias("weekend_indr"),
                    F.col("bids").cast("long"), F.col("active_auctions").cast("long"),
                    F.col("bidders").cast("long")))
