"""Brings the stored history up to date with what was captured since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.operators import bidders as B
from gavel.operators import capture as K
from gavel.operators import cleaning as C
from gavel.operators import items as I
from gavel.plans.common import materialize, output_dir, stored_auctions, stored_bids, write_table
from gavel.schemas import AUCTION_COLUMNS, BID_COLUMNS
from gavel.sources.tables import read_table


def update_auction_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the auctions finished in archived pages to the stored history and refresh the analyses.

    Writes ``bad_pages``, the merged ``auction`` and ``bid_history``,
    ``item_summary`` and ``user_summary``.  Returns, per auction of the merged
    table, where it came from and how many of its bids are still missing.  The
    merged tables are clean, so running over them again adds nothing.
    """
    out = output_dir(spark, "update_auction_history", out_dir)
    facts = materialize(K.page_facts(read_table(spark, data_dir, "auction_snapshots")))
    K.bad_pages(facts).write.mode("overwrite").parquet(f"{out}/bad_pages")
    records = write_table(K.auction_records(K.auction_outcomes(facts), K.captured_bids(facts)), f"{out}/captured")
    stored = stored_auctions(spark, data_dir)
    captured_bids = records.select("auction_id", F.inline("bids")).filter("price IS NOT NULL")
    auctions = write_table(C.merge_auctions(
        stored.select(*AUCTION_COLUMNS).unionByName(records.select(*AUCTION_COLUMNS))), f"{out}/auction")
    bids = write_table(C.clean_bids(
        stored_bids(spark, data_dir).select(*BID_COLUMNS).unionByName(captured_bids.select(*BID_COLUMNS))), f"{out}/bid_history")
    I.item_summary(I.auction_summary(auctions, bids)).write.mode("overwrite").parquet(f"{out}/item_summary")
    B.user_summary(auctions, materialize(B.daily_activity(bids, cleaned=True))).write.mode("overwrite").parquet(f"{out}/user_summary")
    sources = (stored.select("auction_id", F.lit(True).alias("stored"))
               .unionByName(records.select("auction_id", F.lit(False).alias("stored")))
               .groupBy("auction_id").agg(F.bool_or("stored").alias("in_stored"), F.bool_or(~F.col("stored")).alias("in_pages")))
    audit = C.audit_missing_bids(auctions, bids).select("auction_id", "captured", "missing")
    return (auctions.join(sources, "auction_id").join(audit, "auction_id")
            .select("auction_id", "item_id", "winner", "win_price", "in_stored", "in_pages", "captured", "missing"))
