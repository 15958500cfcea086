"""Item and bidder analysis jobs over the stored bid and auction tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.operators import bidders as B
from gavel.operators import cleaning as C
from gavel.operators import items as I
from gavel.operators import activity, calendar, segments, strength
from gavel.plans.common import (materialize, output_dir, stored_auctions, stored_bids,
                                unique_auctions, unique_bids, write_table)
from gavel.sources.maintained import MaintainedTable
from gavel.sources.tables import read_table


# ---- cleaning -----------------------------------------------------------------

def clean_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bids without duplicates, renumbered by price within each auction."""
    return C.clean_bids(stored_bids(spark, data_dir))


def clean_bids_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned bid table (replacing an earlier one) and return it."""
    out = output_dir(spark, "clean_bids", out_dir)
    return write_table(C.clean_bids(stored_bids(spark, data_dir)), f"{out}/bid_history")


def merge_auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored auctions reduced to their most complete copy per auction_id."""
    return unique_auctions(spark, data_dir)


def merge_auctions_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the stored auction rows into the auction table under ``out_dir``.

    Merging into an existing table keeps the preferred copy per auction_id,
    so a rerun leaves the table unchanged.
    """
    out = output_dir(spark, "merge_auctions", out_dir)
    table = MaintainedTable(f"{out}/auction", ["auction_id"], C.merge_auctions)
    table.upsert(stored_auctions(spark, data_dir))
    return table.result(spark)


def latest_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.latest_bids(stored_bids(spark, data_dir), k=10)


def duplicate_bid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.duplicate_bid_report(stored_bids(spark, data_dir))


def validate_bid_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count rule breaks per rule; offending rows go to a quarantine table (with their
    rule and number of offending copies), the other rows pass on unchanged."""
    out = output_dir(spark, "validate_bid_history", out_dir)
    flagged = write_table(C.flag_bid_rules(stored_bids(spark, data_dir), stored_auctions(spark, data_dir)),
                          f"{out}/_flagged")
    C.quarantined_bids(flagged).write.mode("overwrite").parquet(f"{out}/quarantine")
    C.passed_bids(flagged).write.mode("overwrite").parquet(f"{out}/bid_history")
    return C.validate_bid_history(flagged)


def audit_missing_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.audit_missing_bids(stored_auctions(spark, data_dir), stored_bids(spark, data_dir))


def missed_bid_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and at which prices the collectors missed bids."""
    return C.missed_bid_gaps(stored_auctions(spark, data_dir), materialize(clean_bids(spark, data_dir)))


def bidder_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bidders scored by whom they beat, to know which opponents to avoid."""
    return strength.bidder_strength(unique_auctions(spark, data_dir), unique_bids(spark, data_dir))


# ---- items ----------------------------------------------------------------------

def auction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.auction_summary(unique_auctions(spark, data_dir), unique_bids(spark, data_dir))


def item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.item_summary(auction_summary(spark, data_dir))


def item_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.item_vouchers(auction_summary(spark, data_dir))


def price_histogram_small(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.price_histogram(unique_auctions(spark, data_dir), 0, 100, 20)


def price_histogram_large(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.price_histogram(unique_auctions(spark, data_dir), 100, 500, 20)


def item_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.item_price_changes(unique_auctions(spark, data_dir))


def item_winner_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which items are worth bidding on, for the winner alone and for all bidders together."""
    return I.item_winner_savings(auction_summary(spark, data_dir))


def item_win_price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.item_win_price_quantiles(unique_auctions(spark, data_dir))


def item_distinct_bidders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.item_distinct_bidders(stored_auctions(spark, data_dir), stored_bids(spark, data_dir))


def bids_by_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.bids_by_calendar_day(stored_bids(spark, data_dir))


def item_analysis_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole item analysis: clean the stored tables, summarise auctions, publish item
    statistics and both price histograms.  Returns item_summary in its order.

    Each stage is written once and read back, so later stages reuse it.
    """
    out = output_dir(spark, "item_analysis_report", out_dir)
    bids = read_table(spark, data_dir, "bid_history")
    auctions = read_table(spark, data_dir, "auction")
    clean_b = write_table(C.clean_bids(bids), f"{out}/bid_history")
    clean_a = write_table(C.merge_auctions(auctions), f"{out}/auction")
    summary = write_table(I.auction_summary(clean_a, clean_b), f"{out}/auction_summary")
    I.price_histogram(clean_a, 0, 100, 20).write.mode("overwrite").parquet(f"{out}/price_histogram_small")
    I.price_histogram(clean_a, 100, 500, 20).write.mode("overwrite").parquet(f"{out}/price_histogram_large")
    items = write_table(I.item_summary(summary), f"{out}/item_summary")
    return items.orderBy(F.col("item_id").asc(), F.col("voucher").desc_nulls_first(), F.col("item_name").asc())


# ---- bidders ----------------------------------------------------------------------

def _user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.user_summary(unique_auctions(spark, data_dir), materialize(B.daily_activity(stored_bids(spark, data_dir))))


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bidder summary for jobs that read it in several branches: computed once."""
    return materialize(_user_rows(spark, data_dir))


def bid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.bid_features(stored_bids(spark, data_dir))


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _user_rows(spark, data_dir)


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.feature_moments(_user_rows(spark, data_dir))


def user_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    users = _users(spark, data_dir)
    return B.user_z_scores(users, B.feature_moments(users))


def _established(spark: SparkSession, data_dir: str, users: DataFrame) -> DataFrame:
    return B.established_bidders(users, B.history_span(stored_bids(spark, data_dir)))


def established_bidders(spark: SparkSession, data_dir: str) -> DataFrame:
    est = _established(spark, data_dir, _user_rows(spark, data_dir))
    return est.select("bidder", "duration_active", "count_auctions")


def cohort_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.cohort_features(_established(spark, data_dir, _user_rows(spark, data_dir)))


def cohort_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    users = _users(spark, data_dir)
    z = B.user_z_scores(users, B.feature_moments(users))
    return B.cohort_z_scores(z, _established(spark, data_dir, users))


def bidder_analysis_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole bidder analysis: clean the stored tables, write the bidder summary, the
    z-scores of all bidders, and the features and z-scores of established bidders.
    Returns the cohort z-scores."""
    out = output_dir(spark, "bidder_analysis_report", out_dir)
    bids = read_table(spark, data_dir, "bid_history")
    auctions = read_table(spark, data_dir, "auction")
    clean_b = write_table(C.clean_bids(bids), f"{out}/bid_history")
    clean_a = write_table(C.merge_auctions(auctions), f"{out}/auction")
    users = write_table(B.user_summary(clean_a, materialize(B.daily_activity(clean_b))), f"{out}/user_summary")
    moments = B.feature_moments(users)
    z = write_table(B.user_z_scores(users, moments), f"{out}/user_summary_z_scores")
    est = B.established_bidders(users, B.history_span(bids))
    B.cohort_features(est).write.mode("overwrite").parquet(f"{out}/cohort_features")
    return write_table(B.cohort_z_scores(z, est), f"{out}/cohort_z_scores")


def bidder_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bidder's bidding sessions (runs of bids without a 30-minute silence)."""
    return activity.bidder_sessions(unique_bids(spark, data_dir))


def item_auction_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, how often its auctions end and the gaps between them."""
    return activity.item_auction_cadence(unique_auctions(spark, data_dir), unique_bids(spark, data_dir))


def bidder_item_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bidder, how concentrated the bidding is on one item."""
    return activity.bidder_item_loyalty(unique_auctions(spark, data_dir), unique_bids(spark, data_dir))


def bidder_rivalries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bidders who keep outbidding each other."""
    return activity.bidder_rivalries(unique_bids(spark, data_dir))


def bidder_segments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Established bidders in segments of similar behaviour.

    Writes the size and the mean scores of each segment as the table ``segments``.
    """
    out = output_dir(spark, "bidder_segments", out_dir)
    scores = write_table(cohort_z_scores(spark, data_dir), f"{out}/cohort_z_scores")
    assigned = write_table(segments.assign_segments(scores), f"{out}/assigned")
    profiles = write_table(segments.segment_profiles(assigned), f"{out}/segments")
    return segments.distances(assigned, profiles)
