"""Link tracking: which auction links the scanner admits for watching.

The scanner logs ``seen`` (a link passed the watchlist), ``started`` (a worker
began watching it) and ``completed`` (the watch ended).  A link is in flight
from its admission until a later ``completed`` event; a ``seen`` event admits
the link only when it is not in flight.  Since ``seen`` always leaves the link
in flight and ``completed`` always ends the flight, a ``seen`` admits exactly
when the link's previous ``seen``/``completed`` event (by event_id) is not a
``seen``.  That is a lag within each link, computed blockwise so a very busy
link is not confined to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators.ordering import rank_within, running_sum, with_previous

# Event ids handled per block when ordering the events of one link.
EVENT_BLOCK = 1_000_000
# poll_seq values per block of the running backlog sum.
POLL_BLOCK = 100_000


def unique_events(events: DataFrame) -> DataFrame:
    """One row per event_id (rows equal in event_id are copies)."""
    return events.dropDuplicates(["event_id"])


def admissions(events: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """One row per admitting ``seen`` event: event_id, poll_seq, auction_link and the ``carried`` columns."""
    toggles = unique_events(events).filter(F.col("kind").isin("seen", "completed"))
    ranked = rank_within(toggles, ["auction_link"], "event_id", "__r", EVENT_BLOCK)
    prev = with_previous(ranked, ["auction_link"], "__r", ["kind"], n=1)
    admit = (F.col("kind") == "seen") & (F.col("prev1_kind").isNull() | (F.col("prev1_kind") != "seen"))
    return prev.filter(admit).select("event_id", "poll_seq", "auction_link", *carried)


def update_in_flight(in_flight: DataFrame, admitted: DataFrame, completed: DataFrame) -> DataFrame:
    """One scanner step on the set of links in flight: add the admitted links, then
    remove the completed ones (a completed link can be admitted again later).

    All three hold an ``auction_link`` column; links compare as whole strings.
    """
    current = in_flight.select("auction_link").unionByName(admitted.select("auction_link")).distinct()
    return current.join(completed.select("auction_link"), "auction_link", "left_anti")


def new_links(watchlist_links: DataFrame, in_flight: DataFrame) -> DataFrame:
    """Distinct watchlist links not already in flight (the links a scan admits)."""
    return (watchlist_links.select("auction_link").distinct()
            .join(in_flight.select("auction_link"), "auction_link", "left_anti"))


def in_flight_links(events: DataFrame) -> DataFrame:
    """Links still in flight after the last event, with their latest admission.

    started tells whether a ``started`` event followed that admission (a watch
    that crashed before completing shows started true and never completes).
    """
    latest = (admissions(events).groupBy("auction_link")
              .agg(F.max_by(F.struct("event_id", "poll_seq"), "event_id").alias("a")))
    later = (unique_events(events).filter(F.col("kind").isin("started", "completed"))
             .groupBy("auction_link")
             .agg(F.max(F.when(F.col("kind") == "completed", F.col("event_id"))).alias("last_completed"),
                  F.max(F.when(F.col("kind") == "started", F.col("event_id"))).alias("last_started")))
    joined = latest.join(later, "auction_link", "left")
    adm = F.col("a.event_id")
    return (joined.filter(F.col("last_completed").isNull() | (F.col("last_completed") < adm))
            .select("auction_link", F.col("a.poll_seq").alias("admitted_poll_seq"),
                    adm.alias("admitted_event_id"),
                    F.coalesce(F.col("last_started") > adm, F.lit(False)).alias("started")))


def link_backlog(events: DataFrame, poll_block: int = POLL_BLOCK) -> DataFrame:
    """Per scan (poll_seq with any event): admissions there, and admitted links still
    waiting for a worker (admissions minus distinct starts, both up to that scan)."""
    uniq = unique_events(events)
    polls = uniq.groupBy("poll_seq").agg(F.count_if(F.col("kind") == "started").alias("started"))
    admitted = admissions(events).groupBy("poll_seq").agg(F.count(F.lit(1)).alias("admitted"))
    per_poll = (polls.join(admitted, "poll_seq", "left")
                .select("poll_seq", F.coalesce(F.col("admitted"), F.lit(0)).cast("long").alias("admitted"),
                        F.col("started").cast("long")))
    cum = running_sum(per_poll, "poll_seq", ["admitted", "started"], poll_block)
    waiting = (F.col("cum_admitted") - F.col("cum_started")).cast("long")
    return cum.select("poll_seq", "admitted", waiting.alias("waiting"), (waiting > 0).alias("has_backlog"))
