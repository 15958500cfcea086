"""Appending stored bids and auctions to relational tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gavel.schemas import BID_COLUMNS, JDBC_AUCTION_COLUMNS


def write_jdbc(auctions: DataFrame, bids: DataFrame, url: str, bid_table: str = "bid_history",
               auction_table: str = "auction", properties: dict | None = None) -> None:
    """Append bids (8 columns) first, then auctions (7 columns: no voucher, no auto-bid flag).

    Nothing is updated or removed; repeated input rows are appended again.
    The two appends are separate transactions: after a failure between them,
    rerun and clean the bid table (see ``gavel.operators.cleaning``).
    """
    props = dict(properties or {})
    bids.select(*BID_COLUMNS).write.jdbc(url, bid_table, mode="append", properties=props)
    auctions.select(*JDBC_AUCTION_COLUMNS).write.jdbc(url, auction_table, mode="append", properties=props)
