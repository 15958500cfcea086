"""From archived auction pages to bid histories and auction outcomes.

A *watch* is one collector polling one auction link: key
``(collector_id, auction_link)``; a *poll* adds ``poll_seq``.  The job works
in three steps:

1. ``page_facts``: one pass reads every field the later steps need out of the
   page (phase, countdown, lock flag, the first 8 bid rows, the result of a
   closed page).  The ``html`` column is dropped here, before any shuffle, and
   repeated rows (same poll key) are then removed.
2. Per watch: polls up to the first closed page, the previous live poll's
   countdown, and the first sighting of each price.
3. Numbering in capture order (poll ascending, then row position descending,
   as the newest row is on top).

Phases: ``bad`` (no closing ``</html>``, or neither a result element nor both
the countdown and the bid table), ``closed`` (the result's price holds a
digit), ``closing`` (result element without a digit), ``live`` otherwise.
Only live pages give bids.  With ``detect_cancelled`` a live-looking page
whose h3 reads exactly 'Auction Cancelled' gets the phase ``cancelled``
instead (off by default; such a page then gives no bids).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.functions import html as H
from gavel.functions.parse import clock_seconds, link_parts, money
from gavel.functions.text import has_digit
from gavel.operators.ordering import rank_within, with_row_before
from gavel.session import materialize

WATCH = ["collector_id", "auction_link"]
POLL = WATCH + ["poll_seq"]
MAX_ROWS = 8
# Polls handled per block when ordering the polls of one watch.
POLL_BLOCK = 4096

PHASES = ("live", "closing", "closed", "bad", "cancelled")
CANCELLED = "Auction Cancelled"

# What is read from a page, as the page shows it.
PAGE_FIELDS = (
    T.StructType()
    .add("complete", "boolean").add("has_result", "boolean").add("result_price", "string").add("winner", "string")
    .add("retail_value", "string").add("voucher", "string").add("auto_bid", "boolean")
    .add("has_timer", "boolean").add("timer", "string").add("locked", "boolean")
    .add("has_table", "boolean").add("rows", T.ArrayType(T.ArrayType(T.StringType())))
    .add("cancelled", "boolean"))


RESULT_CLASS = "won_price"
RESULT_PRICE = H.Selector(classes=RESULT_CLASS)
RESULT_WINNER = H.Selector(classes="won_username")
BREAKDOWN = H.Selector(classes="price-breakdown")
BREAKDOWN_VALUE = H.Selector(classes="float-right")
VOUCHER = H.Selector(classes="tooltip-bottom voucher-on")
AUTO_BID = H.Selector(classes="tooltip-bottom bidomatic-on")
TIMER = H.Selector("p", contained={"class": "time large-timer"})
LOCK = H.Selector("div", contained={"class": "tooltip-bottom locked big", "style": "display: block;"})
BID_TABLE = H.Selector("table", identifier="bid-history")
TITLE, ROW, CELL = H.Selector("h3"), H.Selector("tr"), H.Selector("td")


def read_page(page: str) -> dict:
    """The fields of one auction page (``PAGE_FIELDS``); of a page that was cut off, only that it was."""
    if not H.has_closing_html(page):
        return {"complete": False}
    page = H.without_scripts(page)
    result = RESULT_PRICE.first(page)
    if result is not None:
        return {
            "complete": True,
            "has_result": True,
            "result_price": H.text_of(result),
            "winner": H.text_of(RESULT_WINNER.first(page)),
            "retail_value": H.text_of(BREAKDOWN_VALUE.first(BREAKDOWN.first(page))),
            "voucher": H.text_of(VOUCHER.first(page)),
            "auto_bid": AUTO_BID.within(page),
        }
    timer, table = TIMER.first(page), BID_TABLE.first(page)
    return {
        "complete": True,
        "has_result": False,
        "has_timer": timer is not None,
        "timer": H.text_of(timer),
        "locked": LOCK.within(page),
        "has_table": table is not None,
        "rows": [[H.text_of(cell) for cell in CELL.contents(row)]
                 for row in islice(ROW.contents(table or ""), MAX_ROWS)],
        "cancelled": any(H.text_of(title) == CANCELLED for title in TITLE.contents(page)),
    }


def result_pages(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose page names a result element; only these can be closed."""
    return snapshots.where(F.contains("html", F.lit(RESULT_CLASS)))


def page_facts(snapshots: DataFrame, detect_cancelled: bool = False) -> DataFrame:
    """One row per distinct poll with everything later steps read from its page.

    Copies of a poll are identical rows, so their facts are identical too:
    they are de-duplicated after parsing, shuffling the small facts and never
    the page; the partial aggregate drops copies before the shuffle, however
    many there are.  Later steps shuffle on finer keys (watch and block, watch
    and price), so even a very long watch is spread over many tasks.
    """
    return parse_pages(snapshots, detect_cancelled).dropDuplicates(POLL)


def parse_pages(snapshots: DataFrame, detect_cancelled: bool = False, carried: Sequence[str] = ()) -> DataFrame:
    """One row per snapshot row with everything later steps read from its page.

    Columns: the poll key, retrieval_time, ``bad_reason`` ('truncated',
    'foreign' or NULL), ``phase``, ``timer_seconds`` and ``lock_state`` (live
    pages only), ``rows`` (the first 8 bid-table rows as cell-text arrays,
    live pages only) and the result fields of closed pages.
    """
    pages = snapshots.select(*POLL, "retrieval_time", *carried, "html")
    read = H.read_pages(pages, read_page, "page", PAGE_FIELDS).select(*POLL, "retrieval_time", *carried, "page.*")
    bad_reason = (F.when(~F.col("complete"), F.lit("truncated"))
                  .when(~F.col("has_result") & ~(F.col("has_timer") & F.col("has_table")), F.lit("foreign")))
    phase = (F.when(bad_reason.isNotNull(), F.lit("bad"))
             .when(F.col("has_result") & has_digit(F.col("result_price")), F.lit("closed"))
             .when(F.col("has_result"), F.lit("closing")))
    if detect_cancelled:
        phase = phase.when(F.col("cancelled"), F.lit("cancelled"))
    facts = read.select("*", bad_reason.alias("bad_reason"), phase.otherwise(F.lit("live")).alias("phase"))
    live = F.col("phase") == "live"
    closed = F.col("phase") == "closed"
    return facts.select(
        *POLL, "retrieval_time", "bad_reason", "phase",
        F.when(live, clock_seconds(F.col("timer"))).alias("timer_seconds"),
        F.when(live, F.col("locked")).alias("lock_state"),
        F.when(live, F.col("rows")).alias("rows"),
        F.when(closed, F.col("winner")).alias("winner"),
        F.when(closed, money(F.col("result_price"))).alias("win_price"),
        F.when(closed, F.when(F.col("winner") == "No Winner", F.lit(0).cast("decimal(12,2)"))
               .otherwise(money(F.col("retail_value")))).alias("actual_price"),
        F.when(closed, F.col("voucher")).alias("voucher"),
        F.when(closed, F.col("auto_bid")).alias("bidomatic_on"),
        *carried,
    )


def page_states(facts: DataFrame) -> DataFrame:
    return facts.select(*POLL, "retrieval_time", "phase", "timer_seconds", "lock_state")


def bad_pages(facts: DataFrame) -> DataFrame:
    """Polls whose page cannot be read, with the reason."""
    return (facts.filter(F.col("bad_reason").isNotNull())
            .select(*POLL, "retrieval_time", F.col("bad_reason").alias("reason")))


def first_closed(facts: DataFrame) -> DataFrame:
    """Per watch with a closed page: the poll_seq of its first closed page."""
    return (facts.filter(F.col("phase") == "closed").groupBy(*WATCH)
            .agg(F.min("poll_seq").alias("closed_poll_seq")))


def until_close(facts: DataFrame) -> DataFrame:
    """Polls up to and including each watch's first closed page (all polls if it never closes)."""
    return (facts.join(first_closed(facts), WATCH, "left")
            .filter(F.col("closed_poll_seq").isNull() | (F.col("poll_seq") <= F.col("closed_poll_seq")))
            .drop("closed_poll_seq"))


def previous_timer(kept: DataFrame) -> DataFrame:
    """Each live poll with its own countdown and the previous live poll's (``seconds_remaining``).

    No reaching further back: an unreadable previous countdown gives NULL.
    """
    return _after_previous(kept).select(*POLL, "timer_seconds", "seconds_remaining")


def _after_previous(kept: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Each live poll with the previous live poll of its watch (``previous_poll_seq``) and its countdown."""
    live = kept.filter(F.col("phase") == "live").select(*POLL, "timer_seconds", *carried)
    return (with_row_before(live, WATCH, "poll_seq", ["poll_seq", "timer_seconds"], POLL_BLOCK)
            .withColumnsRenamed({"before_poll_seq": "previous_poll_seq", "before_timer_seconds": "seconds_remaining"}))


def visible_bids(facts: DataFrame) -> DataFrame:
    """Bid rows shown on live pages: the first 8 table rows whose price cell holds a digit."""
    return shown_bids(facts.filter(F.col("phase") == "live"))


def shown_bids(live: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """``visible_bids`` of live polls; each row keeps the poll's ``carried`` columns."""
    rows = live.filter(F.col("rows").isNotNull()).select(*POLL, *carried, F.posexplode("rows").alias("row_pos", "cells"))
    price_cell = F.get(F.col("cells"), 2)
    return rows.filter(has_digit(price_cell)).select(
        *POLL, F.col("row_pos").cast("int"),
        F.get(F.col("cells"), 1).alias("bidder"),
        money(price_cell).alias("price"),
        F.get(F.col("cells"), 3).alias("bid_method"), *carried,
    )


def first_seen_bids(sightings: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """One row per (watch, price): the sighting with the lowest poll_seq, then the highest row_pos.

    A grouped ``min`` over (poll_seq, -row_pos): partial aggregation removes
    repeated sightings before the shuffle.
    """
    best = (sightings.filter(F.col("price").isNotNull()).groupBy(*WATCH, "price")
            .agg(F.min(F.struct("poll_seq", (-F.col("row_pos")).alias("neg_pos"), "bidder", "bid_method", *carried))
                 .alias("s")))
    return best.select(*WATCH, "price", F.col("s.bidder").alias("bidder"),
                       F.col("s.bid_method").alias("bid_method"), F.col("s.poll_seq").alias("poll_seq"),
                       (-F.col("s.neg_pos")).cast("int").alias("row_pos"), *[F.col(f"s.{c}").alias(c) for c in carried])


FROM_POLL = ["seconds_remaining", "retrieval_time", "lock_state"]


def number_bids(kept: DataFrame) -> DataFrame:
    """The first-seen bids of each watch numbered from 0 in capture order, with the sighting
    poll's retrieval_time, lock_state and previous countdown."""
    return sighted_bids(kept).select(*WATCH, "price", "bid_number", "bidder", "bid_method", *FROM_POLL)


def sighted_bids(kept: DataFrame) -> DataFrame:
    """``number_bids`` with the poll that each bid was first seen on, and the live poll before it.

    These are put on the poll before its bid rows are taken apart, so no join is needed to find them again.
    """
    from_poll = [*FROM_POLL, "previous_poll_seq"]
    polls = _after_previous(kept, ["retrieval_time", "lock_state", "rows"])
    # Numbering reads the bids twice, for the counts of each block and for the ranks inside.
    first = materialize(first_seen_bids(shown_bids(polls, from_poll), from_poll))
    return rank_within(first, WATCH, "poll_seq", "bid_number", POLL_BLOCK, tiebreak=[F.col("row_pos").desc()])


def captured_bids(facts: DataFrame) -> DataFrame:
    """The numbered bid history of every watch (skips bad pages and polls after the close)."""
    return with_auction_id(number_bids(until_close(facts)))


def with_auction_id(numbered: DataFrame) -> DataFrame:
    """Numbered bids as a bid history: with the auction id that their link names."""
    return numbered.select(*WATCH, link_parts(F.col("auction_link"))["auction_id"].alias("auction_id"), "bid_number", "bidder",
                           "price", "bid_method", "seconds_remaining", "retrieval_time", "lock_state")


def auction_outcomes(facts: DataFrame) -> DataFrame:
    """Per watch with a closed page: the result read from its first closed page."""
    closed = facts.filter(F.col("phase") == "closed")
    first = (closed.groupBy(*WATCH)
             .agg(F.min_by(F.struct("winner", "win_price", "actual_price", "voucher", "bidomatic_on",
                                    "poll_seq"), F.col("poll_seq")).alias("r")))
    parts = link_parts(F.col("auction_link"))
    return first.select(
        *WATCH, parts["auction_id"].alias("auction_id"), parts["item_id"].alias("item_id"),
        parts["item_name"].alias("item_name"),
        "r.winner", "r.win_price", "r.actual_price", "r.voucher", "r.bidomatic_on",
        F.col("r.poll_seq").alias("closed_poll_seq"))


BID_FIELDS = ["bid_number", "bidder", "price", "bid_method", "seconds_remaining", "retrieval_time", "lock_state"]


def auction_records(outcomes: DataFrame, bids: DataFrame) -> DataFrame:
    """One nested record per finished watch with a numeric auction id: link parts,
    result and the watch's bids ordered by bid_number (empty when none).

    The bids of one watch are bounded by one auction's length; they are
    gathered per watch only because the record format nests them.
    """
    finished = outcomes.filter(F.col("auction_id").isNotNull())
    nested = (bids.groupBy(*WATCH)
              .agg(F.sort_array(F.collect_list(F.struct(*BID_FIELDS))).alias("bids")))
    return (finished.join(nested, WATCH, "left")
            .select(*WATCH, "auction_id", "item_id", "item_name", "winner", "win_price", "actual_price",
                    "voucher", "bidomatic_on",
                    F.coalesce(F.col("bids"), F.array().cast(
                        "array<struct<bid_number:int,bidder:string,price:decimal(12,2),bid_method:string,"
                        "seconds_remaining:int,retrieval_time:timestamp,lock_state:boolean>>")).alias("bids")))


def finished_auctions(records: DataFrame) -> DataFrame:
    """One record per auction id, without the collector that kept it."""
    return one_record_each(records).drop("collector_id")


def one_record_each(records: DataFrame) -> DataFrame:
    """One record per auction id: when several watches finished it, the one with the
    lowest (collector_id, auction_link) is kept whole."""
    best = (records.groupBy("auction_id")
            .agg(F.min_by(F.struct(*[c for c in records.columns if c != "auction_id"]),
                          F.struct("collector_id", "auction_link")).alias("r")))
    return best.select("r.collector_id", "auction_id", "r.item_id", "r.item_name", "r.auction_link", "r.winner",
                       "r.win_price", "r.actual_price", "r.voucher", "r.bidomatic_on", "r.bids")


def latest_polls(facts: DataFrame) -> DataFrame:
    """Each watch's most telling poll: its first closed page, else its last page that isn't bad."""
    closed = F.col("phase") == "closed"
    preference = F.struct(~closed, F.when(closed, F.col("poll_seq")).otherwise(-F.col("poll_seq")))
    best = (facts.filter("phase <> 'bad'").groupBy(*WATCH)
            .agg(F.min_by(F.struct(*[c for c in facts.columns if c not in WATCH]), preference).alias("p")))
    return best.select(*WATCH, "p.*").select(*facts.columns)


def auction_board(polls: DataFrame) -> DataFrame:
    """The state of each watched auction from its latest poll: countdown, price and leading bidder.

    A live page shows the newest bid first; a closed one shows the result.
    """
    newest = F.get(F.filter("rows", lambda cells: has_digit(F.get(cells, 2))), 0)
    live = F.col("phase") == "live"
    return polls.select(
        *POLL, "retrieval_time", "phase", "timer_seconds", "lock_state",
        F.when(live, money(F.get(newest, 2))).otherwise(F.col("win_price")).alias("price"),
        F.when(live, F.get(newest, 1)).otherwise(F.col("winner")).alias("bidder"))


def collector_overlap(snapshots: DataFrame) -> DataFrame:
    """Links watched by two or more collectors, with the collectors and the first poll time."""
    per = (snapshots.groupBy("auction_link", "collector_id").agg(F.min("retrieval_time").alias("t")))
    return (per.groupBy("auction_link")
            .agg(F.count(F.lit(1)).alias("watches"),
                 F.sort_array(F.collect_list("collector_id")).alias("collectors"),
                 F.min("t").alias("first_poll_time"))
            .filter(F.col("watches") >= 2)
            .select("auction_link", F.col("watches").cast("long"), "collectors", "first_poll_time"))


def watch_coverage(facts: DataFrame, bids: DataFrame) -> DataFrame:
    """Per watch: polls, bad polls, whether and when it closed, bids kept, first and last poll time."""
    per = facts.groupBy(*WATCH).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(F.col("phase") == "bad").alias("bad_polls"),
        F.min(F.when(F.col("phase") == "closed", F.col("poll_seq"))).alias("closed_poll_seq"),
        F.min("retrieval_time").alias("first_poll_time"),
        F.max("retrieval_time").alias("last_poll_time"))
    kept = bids.groupBy(*WATCH).agg(F.count(F.lit(1)).alias("bids_captured"))
    return per.join(kept, WATCH, "left").select(
        *WATCH, F.col("polls").cast("long"), F.col("bad_polls").cast("long"),
        F.col("closed_poll_seq").isNotNull().alias("closed"), "closed_poll_seq",
        F.coalesce(F.col("bids_captured"), F.lit(0)).cast("long").alias("bids_captured"),
        "first_poll_time", "last_poll_time")
