"""How far each auction got on its way from the listing page to the stored history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions.parse import link_parts
from gavel.operators.listing import worth_watching

STEPS = ["listed", "watchlisted", "seen", "started", "completed", "watched", "closed", "stored"]


def _marks(rows: DataFrame, auction_id: Column, reached: dict[str, Column]) -> DataFrame:
    """The steps that each row shows its auction to have reached."""
    no = F.lit(False)
    return rows.select(auction_id.alias("auction_id"),
                       *[F.coalesce(reached.get(step, no), no).alias(step) for step in STEPS])


def auction_capture_funnel(cards: DataFrame, events: DataFrame, polls: DataFrame, auctions: DataFrame) -> DataFrame:
    """One row per auction found anywhere, with a flag for each step it reached.

    ``cards`` are listing cards, ``events`` the link log, ``polls`` auction
    pages with their phase.  The flags are independent of each other.  Rows
    are combined per auction before the shuffle, so many copies cost nothing.
    """
    linked = link_parts(F.col("auction_link"))["auction_id"]
    yes = F.lit(True)
    marks = (
        _marks(cards, linked, {"listed": yes, "watchlisted": worth_watching()})
        .unionByName(_marks(events, linked, {k: F.col("kind") == k for k in ("seen", "started", "completed")}))
        .unionByName(_marks(polls, linked, {"watched": yes, "closed": F.col("phase") == "closed"}))
        .unionByName(_marks(auctions, F.col("auction_id"), {"stored": yes})))
    return (marks.filter("auction_id IS NOT NULL").groupBy("auction_id")
            .agg(*[F.bool_or(step).alias(step) for step in STEPS]))
