"""Auction summaries and item statistics.

``auction_summary`` adds bidding duration, lock features and bid counts to
each auction; the item reports group the won auctions by item.  Formulas of
the summary columns are defined here, in one place:

* duration: seconds from the first to the last bid's retrieval_time;
* is_auction_locked: some bid was placed while the auction was locked;
* duration_when_locked: seconds from the first bid to the first locked bid;
* price_when_locked: the lowest locked price;
* count_total_bids, count_single_bid, count_bidomatic, count_winner_bids:
  bids, bids by method label, and bids whose bidder equals the winner text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions.parse import seconds_between
from gavel.operators.cleaning import won_auctions
from gavel.schemas import AUCTION_COLUMNS, MONEY

SINGLE_BID = "Single Bid"
BIDOMATIC = "BidOMatic"


def auction_summary(auctions: DataFrame, bids: DataFrame,
                    single_label: str = SINGLE_BID, auto_label: str = BIDOMATIC) -> DataFrame:
    """One row per auction (all its columns) with duration, lock and bid-count features.

    ``auctions`` should hold one row per auction_id and ``bids`` one per
    (auction_id, price).  Bids are first reduced to one row per bidder of an
    auction, so the join that tells which of them won moves few rows; the sums
    per auction then need no further shuffle.
    """
    locked_time = F.when(F.col("lock_state"), F.col("retrieval_time"))
    per_bidder = bids.groupBy("auction_id", "bidder").agg(
        F.min("retrieval_time").alias("__first"),
        F.max("retrieval_time").alias("__last"),
        F.min(locked_time).alias("__first_locked"),
        F.bool_or(F.col("lock_state")).alias("__locked"),
        F.min(F.when(F.col("lock_state"), F.col("price"))).alias("__price_locked"),
        F.count(F.lit(1)).alias("__n"),
        F.count_if(F.col("bid_method") == single_label).alias("__single"),
        F.count_if(F.col("bid_method") == auto_label).alias("__auto"),
    )
    joined = auctions.join(per_bidder, "auction_id", "left").groupBy(*AUCTION_COLUMNS).agg(
        F.min("__first").alias("__first"),
        F.max("__last").alias("__last"),
        F.min("__first_locked").alias("__first_locked"),
        F.bool_or("__locked").alias("__locked"),
        F.min("__price_locked").alias("price_when_locked"),
        F.sum("__n").alias("count_total_bids"),
        F.sum("__single").alias("count_single_bid"),
        F.sum("__auto").alias("count_bidomatic"),
        F.sum(F.when(F.col("bidder") == F.col("winner"), F.col("__n"))).alias("count_winner_bids"),
    )
    zero = F.lit(0).cast("long")
    return joined.select(
        *AUCTION_COLUMNS,
        seconds_between(F.col("__first"), F.col("__last")).alias("duration"),
        F.coalesce(F.col("__locked"), F.lit(False)).alias("is_auction_locked"),
        seconds_between(F.col("__first"), F.col("__first_locked")).alias("duration_when_locked"),
        F.col("price_when_locked"),
        F.coalesce(F.col("count_total_bids"), zero).alias("count_total_bids"),
        F.coalesce(F.col("count_single_bid"), zero).alias("count_single_bid"),
        F.coalesce(F.col("count_bidomatic"), zero).alias("count_bidomatic"),
        F.coalesce(F.col("count_winner_bids"), zero).alias("count_winner_bids"),
    )


ITEM_KEYS = ["item_id", "item_name", "voucher"]
_FULL_STATS = ["win_price", "actual_price", "price_when_locked", "count_total_bids",
               "count_single_bid", "count_bidomatic", "count_winner_bids"]
_NO_DEVIATION = ["duration", "duration_when_locked"]

ITEM_SUMMARY_COLUMNS = (
    ITEM_KEYS + ["count_auctions"]
    + [f"{s}_{c}" for c in _FULL_STATS for s in ("min", "max", "avg", "stddev")]
    + [f"{s}_{c}" for c in _NO_DEVIATION for s in ("min", "max", "avg")]
    + ["is_actual_price_stable", "bidomatic_on_ratio", "auctions_locked_ratio"]
)


def _ratio(flag: Column) -> Column:
    # True rows / all rows, rounded half away from zero to 3 places (NULL flag counts as false).
    hits = F.sum(F.when(flag, 1).otherwise(0)).cast("decimal(20,0)")
    return F.round(hits / F.count(F.lit(1)).cast("decimal(20,0)"), 3).cast("double")


def item_summary_aggregates() -> list[Column]:
    """The aggregate columns of ``item_summary`` (shared with the streaming version)."""
    aggs = [F.count(F.lit(1)).alias("count_auctions")]
    for c in _FULL_STATS:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}"),
                 F.avg(F.col(c).cast("double")).alias(f"avg_{c}"),
                 F.stddev_samp(F.col(c).cast("double")).alias(f"stddev_{c}")]
    for c in _NO_DEVIATION:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}"),
                 F.avg(F.col(c).cast("double")).alias(f"avg_{c}")]
    aggs += [
        # Stable unless two non-NULL actual prices differ (so all-NULL is stable).
        F.coalesce(F.min("actual_price") == F.max("actual_price"), F.lit(True)).alias("is_actual_price_stable"),
        _ratio(F.col("bidomatic_on")).alias("bidomatic_on_ratio"),
        _ratio(F.col("is_auction_locked")).alias("auctions_locked_ratio"),
    ]
    return aggs


def item_summary(summary: DataFrame) -> DataFrame:
    """Statistics of won auctions per (item_id, item_name, voucher).

    Sorted by item_id, then voucher descending with NULL first.  Deviations
    are sample deviations (NULL for a single value); NULLs are skipped.
    """
    grouped = won_auctions(summary).groupBy(*ITEM_KEYS).agg(*item_summary_aggregates())
    return grouped.select(*ITEM_SUMMARY_COLUMNS).orderBy(
        F.col("item_id").asc(), F.col("voucher").desc_nulls_first(), F.col("item_name").asc())


def item_vouchers(summary: DataFrame) -> DataFrame:
    """Per item, its won auctions' distinct vouchers, sorted by code point, joined by ','."""
    return (won_auctions(summary).groupBy("item_id", "item_name")
            .agg(F.array_join(F.sort_array(F.collect_set("voucher")), ",").alias("voucher_agg")))


def price_histogram(auctions: DataFrame, lo: float, hi: float, n: int) -> DataFrame:
    """Won auctions bucketed by actual_price: ``n`` equal buckets on [lo, hi).

    Bucket 0 holds prices below ``lo`` and ``n + 1`` those from ``hi`` up.
    One row per non-empty bucket, sorted by bucket.
    """
    price = F.col("actual_price").cast("double")
    bucket = (F.when(price < lo, F.lit(0))
              .when(price >= hi, F.lit(n + 1))
              .otherwise(F.floor((price - lo) / ((hi - lo) / n)) + 1).cast("int"))
    return (won_auctions(auctions).filter(F.col("actual_price").isNotNull())
            .groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("auction_count"),
                 F.min("actual_price").alias("min_actual_price"),
                 F.max("actual_price").alias("max_actual_price"))
            .orderBy("bucket"))


def item_price_changes(auctions: DataFrame) -> DataFrame:
    """Items whose retail value (actual_price of won auctions) took two or more values."""
    return (won_auctions(auctions).groupBy("item_id", "item_name")
            .agg(F.count(F.lit(1)).alias("auctions"),
                 F.count_distinct("actual_price").alias("distinct_prices"),
                 F.min("actual_price").alias("min_actual_price"),
                 F.max("actual_price").alias("max_actual_price"))
            .filter(F.col("distinct_prices") >= 2)
            .select("item_id", "item_name", F.col("auctions").cast("long"),
                    F.col("distinct_prices").cast("long"), "min_actual_price", "max_actual_price"))


def item_winner_savings(summary: DataFrame, bid_cost: str = "0.50", increment: str = "0.01") -> DataFrame:
    """Per item: what its won auctions saved against the retail value.

    The winner's saving is the retail value less the final price and the cost
    of the winner's captured bids.  The group's saving charges every bid placed:
    each raised the price by ``increment``, so missed bids count too.
    """
    cost, step = (F.lit(x).cast(MONEY) for x in (bid_cost, increment))
    margin = F.col("actual_price") - F.col("win_price")
    savings = won_auctions(summary).select(
        "item_id", "item_name", (margin - F.col("count_winner_bids") * cost).cast("decimal(22,2)").alias("winner"),
        (margin - F.col("win_price") / step * cost).alias("group"))
    return savings.groupBy("item_id", "item_name").agg(
        F.count(F.lit(1)).alias("auctions_won"),
        F.avg(F.col("winner").cast("double")).alias("avg_winner_saving"),
        F.avg(F.col("group").cast("double")).alias("avg_group_saving"),
        F.sum("winner").cast("decimal(22,2)").alias("total_winner_saving"),
        (F.count_if(F.col("group") > 0) / F.count(F.lit(1))).alias("group_saving_ratio"))


def item_win_price_quantiles(auctions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of win_price of won auctions per item.

    ``percentile_approx`` keeps a mergeable quantile sketch per group (partial
    aggregation, bounded memory); relative rank error is 1 / accuracy.
    """
    return (won_auctions(auctions).groupBy("item_id")
            .agg(F.count(F.lit(1)).cast("long").alias("auctions"),
                 F.percentile_approx("win_price", [0.5, 0.9], accuracy).alias("__q"))
            .select("item_id", "auctions",
                    F.col("__q")[0].cast("decimal(12,2)").alias("p50_win_price"),
                    F.col("__q")[1].cast("decimal(12,2)").alias("p90_win_price")))


def item_distinct_bidders(auctions: DataFrame, bids: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per item: exact distinct (auction_id, price) bids and an estimate of distinct bidders.

    The estimate is a HyperLogLog++ sketch (``approx_count_distinct``), merged
    across partitions, so no item's bidders are ever gathered in one place.
    """
    items = auctions.groupBy("auction_id").agg(F.min("item_id").alias("item_id"))
    per_auction = (bids.groupBy("auction_id", "price").agg(F.min("bidder").alias("__b"))
                   .groupBy("auction_id").agg(F.count(F.lit(1)).alias("__bids")))
    bidders = bids.select("auction_id", "bidder").distinct().join(items, "auction_id")
    sketch = bidders.groupBy("item_id").agg(F.approx_count_distinct("bidder", rsd).alias("approx_bidders"))
    counts = per_auction.join(items, "auction_id").groupBy("item_id").agg(F.sum("__bids").alias("bids"))
    return counts.join(sketch, "item_id").select("item_id", F.col("bids").cast("long"),
                                                 F.col("approx_bidders").cast("long"))
