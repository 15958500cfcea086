"""Thinning the page archive to the pages that bids and results rest on.

Most polls show nothing new.  A page is needed if a bid is first seen on it, if
it holds the countdown that the next such page's bids carry, or if it is the
first one with the watch's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators import capture as K

#: Why a page is kept; of several reasons the first counts.
REASONS = ("bid", "timer", "outcome")


def needed_pages(facts: DataFrame, sighted: DataFrame) -> DataFrame:
    """One row per page to keep, with the first reason that applies.

    ``facts`` is ``capture.page_facts``; ``sighted`` is ``capture.sighted_bids`` of
    its polls up to the close, which names the polls that each bid rests on.
    """
    bids = sighted.select(*K.POLL)
    timers = sighted.filter("previous_poll_seq IS NOT NULL").select(*K.WATCH, F.col("previous_poll_seq").alias("poll_seq"))
    outcomes = K.first_closed(facts).select(*K.WATCH, F.col("closed_poll_seq").alias("poll_seq"))
    found = [pages.select(*K.POLL, F.lit(i).alias("i")) for i, pages in enumerate((bids, timers, outcomes))]
    reason = F.get(F.array(*map(F.lit, REASONS)), F.min("i"))
    return found[0].unionByName(found[1]).unionByName(found[2]).groupBy(*K.POLL).agg(reason.alias("reason"))


def differing_rows(left: DataFrame, right: DataFrame) -> int:
    """How many rows two tables of the same columns don't have in common, counting repeated rows."""
    both = left.select("*", F.lit(1).alias("__side")).unionByName(right.select("*", F.lit(-1).alias("__side")))
    surplus = both.groupBy(*left.columns).agg(F.abs(F.sum("__side")).alias("n"))
    return surplus.agg(F.sum("n")).first()[0] or 0
