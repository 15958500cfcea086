"""De-duplication and validation of the stored bid and auction tables.

Collectors overlap (two collectors watching one auction store the same
prices with their own numbering) and files get replayed (exact repeats), so
the stored tables hold duplicates.  These operators reduce them to one bid per
``(auction_id, price)`` and one auction per ``auction_id`` and report what was
wrong.  Survivors are picked by an explicit total order, so results never
depend on input order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.operators.ordering import rank_within, with_previous
from gavel.schemas import AUCTION_COLUMNS, BID_COLUMNS, MONEY

# Prices handled per block when numbering the bids of one auction
# (1,000 bids at the site's 0.01 price step).
PRICE_BLOCK = 10.0


def _bid_survivor_key() -> Column:
    """Order of preference among copies of one bid: the minimum wins.

    Earliest retrieval_time, then a non-NULL seconds_remaining, then lowest
    bid_number, then lowest bidder, bid_method and lock_state (false first)
    by code point; seconds_remaining last so the order is total.
    """
    return F.struct(
        "retrieval_time", F.col("seconds_remaining").isNull().alias("no_countdown"),
        "bid_number", "bidder", "bid_method", "lock_state", "seconds_remaining")


def first_bid_copies(bids: DataFrame) -> DataFrame:
    """One row per ``(auction_id, price)``: the preferred copy, columns unchanged.

    A grouped ``min`` over a struct whose field order is the preference order.
    It holds every other column once, so the copy is read from the minimum
    itself; the partial aggregate drops copies before the shuffle.
    """
    best = bids.groupBy("auction_id", "price").agg(F.min(_bid_survivor_key()).alias("best"))
    return best.select("auction_id", "price", "best.*").select(*BID_COLUMNS)


def clean_bids(bids: DataFrame, price_block: float = PRICE_BLOCK) -> DataFrame:
    """The stored bid table without duplicates, renumbered by price.

    One row per ``(auction_id, price)`` (see ``first_bid_copies``); bid_number
    becomes the 0-based rank of price within the auction.  Idempotent.
    """
    survivors = first_bid_copies(bids).drop("bid_number")
    ranked = rank_within(survivors, ["auction_id"], "price", "bid_number", price_block)
    return ranked.select(*BID_COLUMNS)


def _auction_survivor_key() -> Column:
    """Preference among copies of one auction: a voucher, then the auto-bid flag,
    then a winner, then the lowest remaining values (NULL counts as highest)."""
    return F.struct(
        F.col("voucher").isNull().alias("no_voucher"),
        (~F.coalesce(F.col("bidomatic_on"), F.lit(False))).alias("no_auto_bid"),
        F.col("winner").isNull().alias("no_winner"),
        *[x for c in AUCTION_COLUMNS if c != "auction_id" for x in (F.col(c).isNull().alias(f"null_{c}"), c)],
    )


def merge_auctions(auctions: DataFrame) -> DataFrame:
    """One row per auction_id: the most complete stored copy.

    A rewrite that lost its tooltips has voucher NULL and bidomatic_on false,
    so copies with a voucher, then with the flag, then with a winner win;
    remaining ties go to the lowest values.  All nine columns come from the
    chosen copy.
    """
    best = auctions.groupBy("auction_id").agg(F.min(_auction_survivor_key()).alias("best"))
    return best.select("auction_id", "best.*").select(*AUCTION_COLUMNS)


def won_auctions(auctions: DataFrame) -> DataFrame:
    """Auctions with a real winner (not NULL, not exactly 'No Winner')."""
    return auctions.filter(F.col("winner").isNotNull() & (F.col("winner") != F.lit("No Winner")))


def latest_bids(bids: DataFrame, k: int = 10) -> DataFrame:
    """The last ``k`` captured bids of each auction (highest prices), bid_rank 1 = highest.

    Each task keeps its ``k`` best rows of an auction before the shuffle, so even an auction
    with very many bids sends few.
    """
    highest = Window.partitionBy("auction_id").orderBy(F.desc("price"))
    return (first_bid_copies(bids).withColumn("bid_rank", F.row_number().over(highest)).filter(F.col("bid_rank") <= k)
            .select("auction_id", "bid_rank", "price", "bidder", "bid_method"))


def duplicate_bid_report(bids: DataFrame) -> DataFrame:
    """Per auction with duplicates: stored rows, distinct prices, duplicate rows and exact repeats.

    Exact repeats are rows beyond the first among rows equal in all eight
    columns (NULL equal to NULL); the rest of the duplicates are collector copies.
    """
    whole = bids.groupBy(*BID_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_price = (whole.groupBy("auction_id", "price")
                 .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")))
    per_auction = (per_price.groupBy("auction_id")
                   .agg(F.sum("rows").alias("rows_stored"),
                        F.count(F.lit(1)).alias("distinct_prices"),
                        F.sum("distinct_rows").alias("distinct_whole")))
    return (per_auction.filter(F.col("rows_stored") > F.col("distinct_prices"))
            .select("auction_id",
                    F.col("rows_stored").cast("long").alias("rows_stored"),
                    F.col("distinct_prices").cast("long").alias("distinct_prices"),
                    (F.col("rows_stored") - F.col("distinct_prices")).cast("long").alias("duplicate_rows"),
                    (F.col("rows_stored") - F.col("distinct_whole")).cast("long").alias("exact_repeats")))


VALIDATION_RULES = ["repeated_price", "orphan_bid", "price_above_win"]


def flag_bid_rules(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """Stored bids grouped into distinct whole rows, with the rules each breaks.

    One row per distinct stored row: its eight columns, ``copies`` (how often
    it is stored), ``kept`` (whether it is the preferred copy of its
    (auction_id, price), as ``first_bid_copies`` picks it) and the offending
    copies per rule: ``repeated_price`` (copies beyond the first per
    (auction_id, price)), ``orphan_bid`` (auction absent from the auction
    table) and ``price_above_win`` (price above the largest stored win_price
    of its auction).

    Identical rows are counted with a partial aggregate before any shuffle,
    so even a huge group of copies never lands whole in one task.
    """
    groups = bids.groupBy(*BID_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    kept = groups.groupBy("auction_id", "price").agg(F.min(_bid_survivor_key()).alias("k"))
    limits = auctions.groupBy("auction_id").agg(F.max("win_price").alias("__max_win"))
    joined = groups.join(kept, ["auction_id", "price"], "left").join(limits, "auction_id", "left")
    is_kept = F.col("k").eqNullSafe(_bid_survivor_key())  # the key holds every other column
    orphan = F.col("__max_win").isNull()
    above = F.coalesce(F.col("price") > F.col("__max_win"), F.lit(False))
    return joined.select(
        *BID_COLUMNS, F.col("copies").cast("long"), is_kept.alias("kept"),
        (F.col("copies") - F.when(is_kept, 1).otherwise(0)).cast("long").alias("repeated_price"),
        F.when(orphan, F.col("copies")).otherwise(0).cast("long").alias("orphan_bid"),
        F.when(above, F.col("copies")).otherwise(0).cast("long").alias("price_above_win"))


def validate_bid_history(flagged: DataFrame) -> DataFrame:
    """Counts per rule: offending rows and distinct offending auctions (all rules present)."""
    per_rule = flagged.select("auction_id", F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("n")) for r in VALIDATION_RULES])).alias("x"))
    hits = per_rule.filter(F.col("x.n") > 0)
    counts = hits.groupBy(F.col("x.rule").alias("rule")).agg(
        F.sum("x.n").alias("offending_rows"), F.count_distinct("auction_id").alias("offending_auctions"))
    spark = flagged.sparkSession
    all_rules = spark.createDataFrame([(r,) for r in VALIDATION_RULES], "rule string")
    return (all_rules.join(F.broadcast(counts), "rule", "left")
            .select("rule",
                    F.coalesce(F.col("offending_rows"), F.lit(0)).cast("long").alias("offending_rows"),
                    F.coalesce(F.col("offending_auctions"), F.lit(0)).cast("long").alias("offending_auctions")))


def quarantined_bids(flagged: DataFrame) -> DataFrame:
    """Offending stored rows with their rule and how many of their copies offend."""
    per_rule = flagged.select(*BID_COLUMNS, F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("copies")) for r in VALIDATION_RULES])).alias("x"))
    return per_rule.filter(F.col("x.copies") > 0).select(*BID_COLUMNS, "x.rule", "x.copies")


def passed_bids(flagged: DataFrame) -> DataFrame:
    """The rows that break no rule: one preferred copy per (auction_id, price), unchanged."""
    ok = F.col("kept") & (F.col("orphan_bid") == 0) & (F.col("price_above_win") == 0)
    return flagged.filter(ok).select(*BID_COLUMNS)


def audit_missing_bids(auctions: DataFrame, bids: DataFrame, increment: str = "0.01") -> DataFrame:
    """Per stored auction: bids expected from its final price, bids captured, bids missing.

    Each bid raises the price by ``increment``, so an auction won at
    win_price had win_price / increment bids (the largest win_price when
    copies disagree); captured counts distinct prices, so repeats count once.
    """
    finals = auctions.groupBy("auction_id").agg(F.max("win_price").alias("win_price"))
    captured = (bids.select("auction_id", "price").distinct()
                .groupBy("auction_id").agg(F.count(F.lit(1)).alias("captured")))
    # Exact decimal division; rounding guards against a win_price off the price grid.
    expected = F.round(F.col("win_price") / F.lit(increment).cast("decimal(12,2)")).cast("long")
    return (finals.join(captured, "auction_id", "left")
            .select("auction_id", expected.alias("expected"),
                    F.coalesce(F.col("captured"), F.lit(0)).cast("long").alias("captured"))
            .withColumn("missing", (F.col("expected") - F.col("captured")).cast("long")))


def missed_bid_gaps(auctions: DataFrame, cleaned: DataFrame, increment: str = "0.01") -> DataFrame:
    """Where bids are missing: each run of neighbouring prices that were never captured.

    An auction had one bid at every ``increment`` up to its largest stored
    win_price.  ``cleaned`` is ``clean_bids``, whose dense numbering lets each bid
    find the one before it without gathering an auction in one task.  The times
    are those of the captured bids around the run, NULL beyond the first and last.
    ``place`` is 'start', 'middle', 'end' or, when nothing was captured, 'all'.
    """
    step = F.lit(increment).cast(MONEY)
    finals = auctions.groupBy("auction_id").agg(F.max("win_price").alias("final")).filter(F.col("final") >= step)
    captured = (cleaned.select("auction_id", "bid_number", "price", "retrieval_time").join(finals, "auction_id")
                .filter(F.col("price").between(step, F.col("final"))))
    below = with_previous(captured, ["auction_id"], "bid_number", ["price", "retrieval_time"], n=1)
    first = F.col("prev1_price").isNull()
    between = below.select(
        "auction_id", (F.coalesce("prev1_price", F.lit(0).cast(MONEY)) + step).cast(MONEY).alias("from_price"),
        (F.col("price") - step).cast(MONEY).alias("to_price"), F.col("prev1_retrieval_time").alias("after_time"),
        F.col("retrieval_time").alias("before_time"), F.when(first, "start").otherwise("middle").alias("place"))
    last = captured.groupBy("auction_id").agg(F.max(F.struct("price", "retrieval_time")).alias("last"))
    beyond = finals.join(last, "auction_id", "left").select(
        "auction_id", (F.coalesce("last.price", F.lit(0).cast(MONEY)) + step).cast(MONEY).alias("from_price"),
        F.col("final").alias("to_price"), F.col("last.retrieval_time").alias("after_time"),
        F.lit(None).cast("timestamp").alias("before_time"), F.when(F.col("last").isNull(), "all").otherwise("end").alias("place"))
    missed = F.round((F.col("to_price") - F.col("from_price")) / step).cast("long") + 1
    return (between.unionByName(beyond).filter(F.col("from_price") <= F.col("to_price"))
            .select("auction_id", "from_price", "to_price", missed.alias("missed"), "after_time", "before_time", "place"))
