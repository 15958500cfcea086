"""Explicit schemas of the stored tables and the archived page tables.

Every reader passes one of these instead of inferring types from data.
Money is ``decimal(12,2)`` because a price is an equality key (one bid per
price per auction) and binary floats would break that.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

BID_HISTORY = T.StructType([
    T.StructField("auction_id", T.LongType()),
    T.StructField("bid_number", T.IntegerType()),
    T.StructField("bidder", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("bid_method", T.StringType()),
    T.StructField("seconds_remaining", T.IntegerType()),
    T.StructField("retrieval_time", T.TimestampType()),
    T.StructField("lock_state", T.BooleanType()),
])
BID_COLUMNS = [f.name for f in BID_HISTORY.fields]

AUCTION = T.StructType([
    T.StructField("auction_id", T.LongType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("auction_link", T.StringType()),
    T.StructField("winner", T.StringType()),
    T.StructField("win_price", MONEY),
    T.StructField("actual_price", MONEY),
    T.StructField("voucher", T.StringType()),
    T.StructField("bidomatic_on", T.BooleanType()),
])
AUCTION_COLUMNS = [f.name for f in AUCTION.fields]

# The seven columns of the relational auction table (no voucher, no auto-bid flag).
JDBC_AUCTION_COLUMNS = AUCTION_COLUMNS[:7]

AUCTION_SNAPSHOTS = T.StructType([
    T.StructField("collector_id", T.StringType()),
    T.StructField("auction_link", T.StringType()),
    T.StructField("poll_seq", T.LongType()),
    T.StructField("retrieval_time", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

LISTING_SNAPSHOTS = T.StructType([
    T.StructField("poll_seq", T.LongType()),
    T.StructField("collector_id", T.StringType()),
    T.StructField("retrieval_time", T.TimestampType()),
    T.StructField("base_url", T.StringType()),
    T.StructField("html", T.StringType()),
])

LINK_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("poll_seq", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("auction_link", T.StringType()),
    T.StructField("kind", T.StringType()),
])

LAKE_OBJECTS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("last_modified", T.TimestampType()),
    T.StructField("length", T.LongType()),
])

FLEET_STATUS = T.StructType([
    T.StructField("as_of", T.TimestampType()),
    T.StructField("instance_id", T.StringType()),
])

# The bids of one auction record, ordered by bid_number.
BID_STRUCT = T.StructType([f for f in BID_HISTORY.fields if f.name != "auction_id"])
AUCTION_RECORD = T.StructType(AUCTION.fields + [T.StructField("bids", T.ArrayType(BID_STRUCT))])

TABLES = {
    "bid_history": BID_HISTORY,
    "auction": AUCTION,
    "auction_snapshots": AUCTION_SNAPSHOTS,
    "listing_snapshots": LISTING_SNAPSHOTS,
    "link_events": LINK_EVENTS,
    "lake_objects": LAKE_OBJECTS,
    "fleet_status": FLEET_STATUS,
}
