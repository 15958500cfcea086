"""How strong bidders are, judged by whom they beat.

Everyone with a bid in a won auction lost it to its winner, so losses are links
from losers to winners.  A bidder's score flows along them, in proportion to how
often each winner beat the bidder; who beats strong bidders becomes strong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.operators.cleaning import won_auctions
from gavel.session import materialize

DAMPING = 0.85  # share of the scores that flows along the losses; the rest is spread evenly
TOLERANCE = 1e-5  # largest relative change of a score at which the search ends


def _name(column: str) -> Column:
    return F.btrim(F.col(column), F.lit(" \t\r\n"))


def bidder_strength(auctions: DataFrame, bids: DataFrame, damping: float = DAMPING,
                    tolerance: float = TOLERANCE) -> DataFrame:
    """One row per bidder in won auctions: wins, losses (auctions) and score; the scores sum to 1.

    ``auctions`` holds one row per auction_id, ``bids`` one per (auction_id, price).
    White space around names is dropped.  Losses are counted per pair of
    bidders before the scores flow, and a bidder without losses spreads the
    score over all.  Each step keeps one row per bidder in the checkpoint folder.
    """
    won = won_auctions(auctions).select("auction_id", _name("winner").alias("winner"))
    took_part = bids.filter("bidder IS NOT NULL").select("auction_id", _name("bidder").alias("bidder")).distinct()
    results = materialize(took_part.join(won, "auction_id").groupBy("bidder", "winner").agg(F.count(F.lit(1)).alias("n")))
    lost = results.filter("bidder <> winner")
    bidders = materialize(
        won.select(F.col("winner").alias("bidder"), F.lit(1).alias("won"), F.lit(0).alias("lost"))
        .unionByName(results.select("bidder", F.lit(0).alias("won"), F.when(F.col("bidder") != F.col("winner"), F.col("n"))
                                    .otherwise(0).alias("lost")))
        .groupBy("bidder").agg(F.sum("won").alias("wins"), F.sum("lost").alias("losses")))
    count = bidders.count()
    shares = materialize(lost.join(bidders.select("bidder", "losses"), "bidder")
                         .select("bidder", "winner", (F.col("n") / F.col("losses")).alias("share")))
    scores = bidders.withColumn("score", F.lit(1 / max(count, 1)))
    change, unbeaten = (1.0, bidders.filter("losses = 0").count() / count) if count else (0.0, 0.0)
    while change > tolerance:
        gained = (shares.join(scores.select("bidder", "score"), "bidder")
                  .groupBy(F.col("winner").alias("bidder")).agg(F.sum(F.col("share") * F.col("score")).alias("gained")))
        score = F.lit((1 - damping) / count) + damping * (F.coalesce("gained", F.lit(0.0)) + F.lit(unbeaten / count))
        scores = materialize(scores.withColumnRenamed("score", "earlier").join(gained, "bidder", "left")
                             .select("bidder", "wins", "losses", "earlier", score.alias("score")))
        change, unbeaten = scores.agg(F.max(F.abs(F.col("score") - F.col("earlier")) / F.col("score")),
                                      F.sum(F.when(F.col("losses") == 0, F.col("score")).otherwise(0.0))).first()
        scores = scores.drop("earlier")
    return scores.select("bidder", "wins", "losses", "score")
