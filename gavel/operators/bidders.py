"""Bidder behaviour: per-bid features, per-bidder summary, z-scores, cohorts.

The bidder summary is defined here (one place) from the cleaned bids and
auctions:

* count_bids, count_auctions, duration_active (seconds first to last bid);
* bidomatic_ratio: share of bids placed with the auto-bidder;
* voucher_bid_ratio: share of bids placed in auctions that came with a voucher;
* active_days_ratio: distinct UTC bid dates / (days from first to last date + 1);
* bids_per_active_day: count_bids / distinct bid dates;
* avg_ and max_bid_response_time_seconds: gap to the auction's previous
  captured bid (NULL for an auction's lowest price);
* bid_back_ratio: share of bids answering being outbid (same bidder two bids
  earlier, someone else in between);
* max_bid_ratio: the bidder's largest share of any one auction's bids;
* sum_value_won_less_vouchers: over wins, actual_price - voucher bids x bid_cost,
  voucher bids being the first integer of the voucher text (else 0);
  ``_per_auction`` divides it by count_auctions;
* cost_bids_less_vouchers: (count_bids - voucher bids won) x bid_cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.parse import first_integer, seconds_between, utc_date
from gavel.operators.cleaning import PRICE_BLOCK, first_bid_copies
from gavel.operators.ordering import rank_within, with_previous
from gavel.schemas import MONEY

BID_COST = "0.50"
BIDOMATIC = "BidOMatic"

FEATURES = ["count_bids", "bidomatic_ratio", "voucher_bid_ratio", "count_auctions",
            "active_days_ratio", "bids_per_active_day", "avg_bid_response_time_seconds",
            "max_bid_response_time_seconds", "bid_back_ratio", "max_bid_ratio"]
VALUE_COLUMNS = ["sum_value_won_less_vouchers", "sum_value_won_less_vouchers_per_auction",
                 "cost_bids_less_vouchers"]
USER_SUMMARY_COLUMNS = [
    "bidder", "count_bids", "count_auctions", "duration_active", "bidomatic_ratio",
    "voucher_bid_ratio", "active_days_ratio", "bids_per_active_day",
    "avg_bid_response_time_seconds", "max_bid_response_time_seconds", "bid_back_ratio",
    "max_bid_ratio", "sum_value_won_less_vouchers", "sum_value_won_less_vouchers_per_auction",
    "cost_bids_less_vouchers",
]


def bid_features_full(bids: DataFrame, price_block: float = PRICE_BLOCK) -> DataFrame:
    """Cleaned bids (one per auction_id, price) with response time and bid-back flag.

    Neighbours are captured bids in price order; missed bids are not imagined.
    Keeps bid_method for the bidder summary.
    """
    survivors = first_bid_copies(bids).select("auction_id", "price", "bidder", "bid_method", "retrieval_time")
    return features_by_number(rank_within(survivors, ["auction_id"], "price", "bid_number", price_block))


def features_by_number(cleaned: DataFrame) -> DataFrame:
    """``bid_features_full`` of bids that ``clean_bids`` has numbered by price already."""
    numbered = cleaned.select("auction_id", "price", "bidder", "bid_method", "retrieval_time", "bid_number")
    prev = with_previous(numbered, ["auction_id"], "bid_number", ["bidder", "retrieval_time"], n=2)
    bid_back = (F.col("prev2_bidder").isNotNull() & (F.col("prev2_bidder") == F.col("bidder"))
                & (F.col("prev1_bidder") != F.col("bidder")))
    return prev.select(
        "auction_id", "price", "bidder", "bid_method", "retrieval_time",
        seconds_between(F.col("prev1_retrieval_time"), F.col("retrieval_time")).alias("response_time_seconds"),
        F.coalesce(bid_back, F.lit(False)).alias("is_bid_back"),
    )


def bid_features(bids: DataFrame) -> DataFrame:
    """Each captured bid with its response time and whether it answers being outbid."""
    return bid_features_full(bids).drop("bid_method")


def daily_activity(bids: DataFrame, auto_label: str = BIDOMATIC, cleaned: bool = False) -> DataFrame:
    """What each bidder did in each auction on each UTC date: all that the summary needs.

    A hot bidder's rows are combined before they are shuffled.  The summary
    reads this in several branches, so store it; it is far smaller than the bids.
    With ``cleaned``, ``bids`` come from ``clean_bids`` and aren't cleaned again.
    """
    features = features_by_number(bids) if cleaned else bid_features_full(bids)
    return features.groupBy("bidder", "auction_id", utc_date(F.col("retrieval_time")).alias("d")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("bid_method") == auto_label).alias("n_auto"),
        F.min("retrieval_time").alias("first_t"),
        F.max("retrieval_time").alias("last_t"),
        F.sum("response_time_seconds").alias("resp_sum"),
        F.count("response_time_seconds").alias("resp_n"),
        F.max("response_time_seconds").alias("resp_max"),
        F.count_if(F.col("is_bid_back")).alias("n_back"),
    )


def user_summary(auctions: DataFrame, daily: DataFrame, bid_cost: str = BID_COST) -> DataFrame:
    """One row per exact bidder string with bids (formulas in the module docstring).

    ``auctions`` holds one row per auction_id, ``daily`` is ``daily_activity``.
    """
    cost = F.lit(bid_cost).cast(MONEY)
    summed, lowest, highest = ["n", "n_auto", "resp_sum", "resp_n", "n_back"], ["first_t"], ["last_t", "resp_max"]
    per_pair = daily.groupBy("bidder", "auction_id").agg(
        *[how(c).alias(c) for how, columns in ((F.sum, summed), (F.min, lowest), (F.max, highest)) for c in columns])
    totals = daily.groupBy("auction_id").agg(F.sum("n").alias("auction_bids"))
    vouchers = auctions.select("auction_id", F.col("voucher").isNotNull().alias("has_voucher"))
    pairs = (per_pair.join(totals, "auction_id", "left").join(vouchers, "auction_id", "left")
             .withColumn("share", F.col("n") / F.col("auction_bids")))
    per_bidder = pairs.groupBy("bidder").agg(
        F.sum("n").alias("count_bids"),
        F.count(F.lit(1)).alias("count_auctions"),
        F.min("first_t").alias("first_t"),
        F.max("last_t").alias("last_t"),
        F.sum("n_auto").alias("n_auto"),
        F.sum(F.when(F.col("has_voucher"), F.col("n")).otherwise(0)).alias("n_voucher"),
        F.sum("resp_sum").alias("resp_sum"),
        F.sum("resp_n").alias("resp_n"),
        F.max("resp_max").alias("max_bid_response_time_seconds"),
        F.sum("n_back").alias("n_back"),
        F.max("share").alias("max_bid_ratio"),
    )
    days = (daily.select("bidder", "d").distinct()
            .groupBy("bidder").agg(F.count(F.lit(1)).alias("active_days"),
                                   F.min("d").alias("first_d"), F.max("d").alias("last_d")))
    won = auctions.filter(F.col("winner").isNotNull())
    v = first_integer(F.col("voucher"))
    wins = won.groupBy(F.col("winner").alias("bidder")).agg(
        F.sum((F.col("actual_price") - v * cost).cast(MONEY)).alias("value_won"),
        F.sum(v).alias("voucher_bids_won"))
    users = per_bidder.join(days, "bidder").join(wins, "bidder", "left")
    n = F.col("count_bids").cast("double")
    value = F.coalesce(F.col("value_won"), F.lit(0).cast(MONEY)).cast(MONEY)
    return users.select(
        "bidder",
        F.col("count_bids").cast("long"),
        F.col("count_auctions").cast("long"),
        seconds_between(F.col("first_t"), F.col("last_t")).alias("duration_active"),
        (F.col("n_auto") / n).alias("bidomatic_ratio"),
        (F.col("n_voucher") / n).alias("voucher_bid_ratio"),
        (F.col("active_days") / (F.datediff(F.col("last_d"), F.col("first_d")) + 1)).cast("double")
        .alias("active_days_ratio"),
        (n / F.col("active_days")).alias("bids_per_active_day"),
        F.when(F.col("resp_n") > 0, F.col("resp_sum") / F.col("resp_n")).alias("avg_bid_response_time_seconds"),
        F.col("max_bid_response_time_seconds").cast("long"),
        (F.col("n_back") / n).alias("bid_back_ratio"),
        F.col("max_bid_ratio").cast("double"),
        value.alias("sum_value_won_less_vouchers"),
        (value.cast("double") / F.col("count_auctions")).alias("sum_value_won_less_vouchers_per_auction"),
        ((F.col("count_bids") - F.coalesce(F.col("voucher_bids_won"), F.lit(0))) * cost).cast(MONEY)
        .alias("cost_bids_less_vouchers"),
    )


def feature_moments(users: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """One row: mean and sample deviation of each feature over all bidders (NULLs skipped)."""
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"avg_{f}"), F.stddev_samp(x).alias(f"stddev_{f}")]
    return users.agg(*aggs)


def user_z_scores(users: DataFrame, moments: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Each bidder's features standardised against all bidders.

    ``moments`` is the one-row ``feature_moments`` result, broadcast to every
    partition.  A NULL value or a NULL or zero deviation gives NULL.
    """
    joined = users.crossJoin(F.broadcast(moments))
    cols = [F.col("bidder")]
    for f in features:
        dev = F.col(f"stddev_{f}")
        z = F.when(dev != 0, (F.col(f).cast("double") - F.col(f"avg_{f}")) / dev)
        cols.append(z.alias(f"z_score_{f}"))
    return joined.select(*cols)


def history_span(bids: DataFrame) -> DataFrame:
    """One row: seconds from the earliest to the latest retrieval_time of all stored bids."""
    return bids.agg(seconds_between(F.min("retrieval_time"), F.max("retrieval_time")).alias("span_seconds"))


def established_bidders(users: DataFrame, span: DataFrame, tenure: float = 0.75,
                        min_auctions: int = 20) -> DataFrame:
    """Bidders active for at least ``tenure`` of the whole history span and in at least
    ``min_auctions`` auctions (both bounds inclusive).  ``span`` is ``history_span``."""
    return (users.crossJoin(F.broadcast(span))
            .filter((F.col("duration_active") >= F.lit(tenure) * F.col("span_seconds"))
                    & (F.col("count_auctions") >= min_auctions))
            .drop("span_seconds"))


COHORT_COLUMNS = ["bidder", "count_bids", "count_auctions", "bidomatic_ratio", "voucher_bid_ratio",
                  "active_days_ratio", "bids_per_active_day", "avg_bid_response_time_seconds",
                  "max_bid_response_time_seconds", "bid_back_ratio", "max_bid_ratio",
                  "sum_value_won_less_vouchers", "sum_value_won_less_vouchers_per_auction",
                  "cost_bids_less_vouchers"]


def cohort_features(established: DataFrame) -> DataFrame:
    return established.select(*COHORT_COLUMNS)


def cohort_z_scores(z_scores: DataFrame, established: DataFrame) -> DataFrame:
    """Z-scores (standardised over all bidders) of the established bidders only."""
    return z_scores.join(established.select("bidder"), "bidder", "left_semi")
