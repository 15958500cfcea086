"""Hand-worked cases at each rule's boundary, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gavel import schemas
from gavel.functions.parse import clock_seconds, link_parts, money, reversed_key
from gavel.operators import bidders as B
from gavel.operators import capture as K
from gavel.operators import cleaning as C
from gavel.operators import items as I
from gavel.operators import links as L
from gavel.operators import listing as S
from gavel.operators.dates import date_dimension

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_clock_seconds(spark):
    df = one_col(spark, ["01:02:03", "00:99:00", "Ended", "05:00", "--:--", " 00:00:09", None])
    assert [r[0] for r in df.select(clock_seconds(F.col("v"))).collect()] == [3723, 5940, None, None, None, 9, None]


def test_money(spark):
    df = one_col(spark, ["$0.03", " $1,299.00\t", "€5", "Checking…", "$", None])
    assert [r[0] for r in df.select(money(F.col("v"))).collect()] == [
        Decimal("0.03"), Decimal("1299.00"), Decimal("5.00"), None, None, None]


def test_link_parts(spark):
    df = one_col(spark, ["http://auctions.test/en/auction-120US-C1-gift-card-1",
                         "https://m.bid-hall.test/en/auction-310084190US-BH34160-drill-pro",
                         "https://www.bidhall.test/en/auction-US"])
    parts = link_parts(F.col("v"))
    rows = df.select(parts["auction_id"], parts["item_id"], parts["item_name"]).collect()
    assert [tuple(r) for r in rows] == [(120, "C1", "gift-card-1"), (None, "310084190US", "BH34160-drill-pro"),
                                        (None, None, None)]


def test_reversed_key(spark):
    df = one_col(spark, [1230, 12, 120], "long")
    assert [r[0] for r in df.select(reversed_key(F.col("v"))).collect()] == [321, 21, 21]


def test_watchlist_bounds(spark):
    rows = [(Decimal("0.04"), 9999), (Decimal("0.05"), 20), (Decimal("0"), 600), (Decimal("0.05"), 19),
            (Decimal("0"), 601), (Decimal("0.03"), None), (None, 30), (None, 10)]
    cards = spark.createDataFrame([(i, i, f"l{i}", p, s) for i, (p, s) in enumerate(rows)],
                                  "poll_seq long, card_pos int, auction_link string, current_price decimal(12,2), "
                                  "seconds_remaining int")
    kept = sorted(r.card_pos for r in S.watchlist(cards).collect())
    assert kept == [0, 1, 2, 6]


LISTING = ('<html><body><div class="auction-item-wrapper normal"><a href="auction-120US-C1-gift-card-1">x</a>'
           '<h3>$0.03</h3><h2 class="time bold">00:05:00</h2></div>'
           '<div class="auction-item-wrapper featured"><a href="auction-121US-C1-gift-card-1">x</a>'
           '<h3>$0.01</h3><h2 class="time bold">00:05:00</h2></div>'
           '<div class="auction-item-wrapper normal"><a href="auction-122US-C2-a&amp;b">x</a>'
           '<h3>$1,000.00</h3><h2 class="time bold">Ended</h2></div></body></html>')


def test_listing_cards(spark):
    pages = spark.createDataFrame([(1, "c", T0, "http://auctions.test/en/", LISTING)], schemas.LISTING_SNAPSHOTS)
    rows = [tuple(r) for r in S.listing_cards(pages).collect()]
    assert rows == [(1, 0, "http://auctions.test/en/auction-120US-C1-gift-card-1", Decimal("0.03"), 300),
                    (1, 1, "http://auctions.test/en/auction-122US-C2-a&b", Decimal("1000.00"), None)]


def _row(cells):
    return "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"


def live_page(timer, locked, bids, blank_rows=0):
    style = "display: block;" if locked else "display: none;"
    rows = "".join(_row(["", b, p, "Single Bid"]) for b, p in bids) + _row(["", "", "", ""]) * blank_rows
    return (f'<html><body><p class="time large-timer">{timer}</p>'
            f'<div class="tooltip-bottom locked big" style="{style}">L</div>'
            f'<table id="bid-history">{rows}</table></body></html>')


CLOSING = '<html><body><span class="won_price">Checking</span><p class="time large-timer">Going</p></body></html>'


def closed_page(winner, price, value=None, voucher=None, auto=False):
    breakdown = f'<div class="price-breakdown"><span class="float-right">{value}</span></div>' if value else ""
    v = f'<div class="tooltip-bottom voucher-on">{voucher}</div>' if voucher else ""
    a = '<div class="tooltip-bottom bidomatic-on"></div>' if auto else ""
    return (f'<html><body><span class="won_username">{winner}</span><span class="won_price">{price}</span>'
            f'{breakdown}{v}{a}</body></html>')


LINK = "http://auctions.test/en/auction-120US-C1-gift-card-1"


def snapshots(spark, pages):
    rows = [("c1", LINK, i + 1, T0 + dt.timedelta(seconds=i), h) for i, h in enumerate(pages)]
    return spark.createDataFrame(rows, schemas.AUCTION_SNAPSHOTS)


def test_bid_capture_hand_worked(spark):
    # Made-up pages: the five polls of the worked example.
    pages = [live_page("00:00:09", False, [("b", "$0.02"), ("a", "$0.01")]),
             live_page("00:00:10", False, [("a", "$0.03"), ("b", "$0.02"), ("a", "$0.01")]),
             CLOSING,
             live_page("00:00:04", True, [("b", "$0.05"), ("c", "$0.04"), ("a", "$0.03"), ("b", "$0.02"), ("a", "$0.01")]),
             closed_page("a", "$0.06", "$25.00", "25 Voucher Bids", auto=True)]
    facts = K.page_facts(snapshots(spark, pages))
    bids = sorted((r.bid_number, r.bidder, r.price, r.seconds_remaining, r.retrieval_time.second, r.lock_state)
                  for r in K.captured_bids(facts).collect())
    assert bids == [(0, "a", Decimal("0.01"), None, 0, False), (1, "b", Decimal("0.02"), None, 0, False),
                    (2, "a", Decimal("0.03"), 9, 1, False), (3, "c", Decimal("0.04"), 10, 3, True),
                    (4, "b", Decimal("0.05"), 10, 3, True)]
    out = K.auction_outcomes(facts).collect()[0]
    assert (out.auction_id, out.winner, out.win_price, out.actual_price, out.voucher, out.bidomatic_on,
            out.closed_poll_seq) == (120, "a", Decimal("0.06"), Decimal("25.00"), "25 Voucher Bids", True, 5)


def test_eight_row_cap_then_digit_filter(spark):
    # Ten rows, the second blank: the first eight rows hold seven bids.
    rows = [(f"u{i}", f"$0.{20 - i:02d}") for i in range(10)]
    page = live_page("00:00:05", False, rows[:1] + [("", "")] + rows[1:9])
    visible = K.visible_bids(K.page_facts(snapshots(spark, [page]))).collect()
    assert sorted(r.row_pos for r in visible) == [0, 2, 3, 4, 5, 6, 7]


def test_no_winner_forces_zero_value(spark):
    facts = K.page_facts(snapshots(spark, [closed_page("No Winner", "$0.00 ")]))
    out = K.auction_outcomes(facts).collect()[0]
    assert (out.winner, out.win_price, out.actual_price) == ("No Winner", Decimal("0.00"), Decimal("0.00"))


def test_bad_pages(spark):
    truncated = live_page("00:00:05", False, [("a", "$0.01")])[:-10]
    foreign = "<html><body><h1>503</h1></body></html>"
    script = live_page("00:00:05", False, [("a", "$0.01")]).replace(
        "</body>", '<script>var x = "<span class=\\"won_price\\">$9</span>";</script></body>')
    facts = K.page_facts(snapshots(spark, [truncated, foreign, script, CLOSING]))
    phases = {r.poll_seq: (r.phase, r.bad_reason) for r in facts.collect()}
    assert phases == {1: ("bad", "truncated"), 2: ("bad", "foreign"), 3: ("live", None), 4: ("closing", None)}


def _events(spark, kinds):
    rows = [(i + 1, 100 + i, T0, "l1", k) for i, k in enumerate(kinds)]
    return spark.createDataFrame(rows, schemas.LINK_EVENTS)


def test_completed_link_is_admitted_again(spark):
    events = _events(spark, ["seen", "seen", "started", "completed", "seen", "completed", "completed"])
    assert sorted(r.event_id for r in L.admissions(events).collect()) == [1, 5]
    assert L.in_flight_links(events).count() == 0
    crashed = _events(spark, ["seen", "started", "seen"])
    row = L.in_flight_links(crashed).collect()[0]
    assert (row.admitted_event_id, row.started) == (1, True)


def _summary(spark, rows):
    cols = ("auction_id long, item_id string, item_name string, voucher string, winner string, "
            "win_price decimal(12,2), actual_price decimal(12,2), price_when_locked decimal(12,2), "
            "count_total_bids long, count_single_bid long, count_bidomatic long, count_winner_bids long, "
            "duration long, duration_when_locked long, bidomatic_on boolean, is_auction_locked boolean")
    return spark.createDataFrame(rows, cols)


def test_item_summary_boundaries(spark):
    base = dict(item_name="n", voucher=None, winner="w", win_price=Decimal("1"), price_when_locked=None,
                count_total_bids=1, count_single_bid=1, count_bidomatic=0, count_winner_bids=0, duration=5,
                duration_when_locked=None, is_auction_locked=False)
    rows = [dict(base, auction_id=1, item_id="A", actual_price=Decimal("5"), bidomatic_on=True)]
    rows += [dict(base, auction_id=10 + i, item_id="B", actual_price=None, bidomatic_on=(i == 0)) for i in range(16)]
    rows += [dict(base, auction_id=99, item_id="B", winner="No Winner", actual_price=Decimal("0"), bidomatic_on=True)]
    order = ["auction_id", "item_id", "item_name", "voucher", "winner", "win_price", "actual_price",
             "price_when_locked", "count_total_bids", "count_single_bid", "count_bidomatic", "count_winner_bids",
             "duration", "duration_when_locked", "bidomatic_on", "is_auction_locked"]
    out = {r.item_id: r for r in I.item_summary(_summary(spark, [tuple(d[c] for c in order) for d in rows])).collect()}
    assert out["A"].stddev_win_price is None and out["A"].count_auctions == 1
    assert out["B"].is_actual_price_stable is True and out["B"].count_auctions == 16
    assert out["B"].bidomatic_on_ratio == 0.063


def test_histogram_buckets(spark):
    prices = ["-1", "0", "4.99", "5", "99.99", "100"]
    rows = [(i, "C", "n", "l", "w", Decimal("1"), Decimal(p), None, False) for i, p in enumerate(prices)]
    auctions = spark.createDataFrame(rows, schemas.AUCTION)
    got = {r.bucket: r.auction_count for r in I.price_histogram(auctions, 0, 100, 20).collect()}
    assert got == {0: 1, 1: 2, 2: 1, 20: 1, 21: 1}


def test_z_scores(spark):
    users = spark.createDataFrame([("a", 1.0, 7.0), ("b", 2.0, 7.0), ("c", 3.0, 7.0)], "bidder string, x double, y double")
    z = B.user_z_scores(users, B.feature_moments(users, ["x", "y"]), ["x", "y"])
    assert sorted((r.bidder, r.z_score_x, r.z_score_y) for r in z.collect()) == [
        ("a", -1.0, None), ("b", 0.0, None), ("c", 1.0, None)]


def test_established_bounds(spark):
    users = spark.createDataFrame([("keep", 75, 20), ("short", 74, 20), ("few", 75, 19)],
                                  "bidder string, duration_active long, count_auctions long")
    span = spark.createDataFrame([(100,)], "span_seconds long")
    assert [r.bidder for r in B.established_bidders(users, span).collect()] == ["keep"]


@pytest.mark.parametrize("day,expected", [
    ("2021-01-01", {"week_of_year_iso": "2021-W53-5", "year_actual": 2020, "day_suffix": "1st",
                    "day_name": "Friday   ", "last_day_of_year": dt.date(2020, 12, 31)}),
    ("2024-12-30", {"week_of_year_iso": "2024-W01-1", "year_actual": 2025, "week_of_month": 5,
                    "day_suffix": "30th", "weekend_indr": False}),
    ("2024-03-12", {"day_suffix": "12th", "day_of_quarter": 72, "mmddyyyy": "03122024  ",
                    "quarter_name": "First", "epoch": 1710201600}),
])
def test_date_dimension(spark, day, expected):
    dim = date_dimension(spark)
    row = dim.filter(F.col("date_actual") == F.lit(day).cast("date")).collect()[0].asDict()
    assert {k: row[k] for k in expected} == expected


def test_date_dimension_shape(spark):
    dim = date_dimension(spark)
    assert dim.count() == 29220 and len(dim.columns) == 29
    first, last = dim.agg(F.min("date_actual"), F.max("date_actual")).collect()[0]
    assert (first, last) == (dt.date(1970, 1, 1), dt.date(2049, 12, 31))


def test_clean_bids_is_idempotent_and_order_free(spark, sf001):
    from gavel.sources.tables import read_table
    bids = read_table(spark, sf001, "bid_history")
    once = C.clean_bids(bids)
    twice = C.clean_bids(once)
    shuffled = C.clean_bids(bids.orderBy(F.rand(3)).repartition(5))
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in shuffled.collect())


def test_cancelled_phase_is_opt_in(spark):
    # A made-up cancelled page that still shows the countdown and the bid table.
    page = live_page("00:00:05", False, [("a", "$0.01")]).replace("<body>", "<body><h3>Auction Cancelled</h3>")
    snaps = snapshots(spark, [page])
    assert K.page_facts(snaps).collect()[0].phase == "live"
    assert K.page_facts(snaps, detect_cancelled=True).collect()[0].phase == "cancelled"


def test_scanner_step_on_links_in_flight(spark):
    def links_df(*names):
        return spark.createDataFrame([(n,) for n in names], "auction_link string")
    flight = links_df("a", "b")
    admitted = L.new_links(links_df("b", "c", "c", "B"), flight)
    assert sorted(r[0] for r in admitted.collect()) == ["B", "c"]
    after = L.update_in_flight(flight, admitted, links_df("a", "c"))
    assert sorted(r[0] for r in after.collect()) == ["B", "b"]
    again = L.new_links(links_df("a"), after)
    assert [r[0] for r in again.collect()] == ["a"]


def test_quarantine_and_pass_on(spark):
    def b(auction, number, who, price, secs):
        return (auction, number, who, Decimal(price), "Single Bid", None, T0 + dt.timedelta(seconds=secs), False)
    rows = [b(1, 0, "a", "0.01", 0)] * 3 + [b(1, 5, "a", "0.01", 9), b(1, 1, "b", "0.02", 1),
                                            b(1, 2, "c", "0.09", 2), b(2, 0, "d", "0.01", 0)]
    bids = spark.createDataFrame(rows, schemas.BID_HISTORY)
    auctions = spark.createDataFrame([(1, "C", "n", "l", "w", Decimal("0.05"), Decimal("5"), None, False)],
                                     schemas.AUCTION)
    flagged = C.flag_bid_rules(bids, auctions)
    counts = {r.rule: (r.offending_rows, r.offending_auctions) for r in C.validate_bid_history(flagged).collect()}
    assert counts == {"repeated_price": (3, 1), "orphan_bid": (1, 1), "price_above_win": (1, 1)}
    quarantine = sorted((r.auction_id, r.bid_number, r.rule, r.copies) for r in C.quarantined_bids(flagged).collect())
    assert quarantine == [(1, 0, "repeated_price", 2), (1, 2, "price_above_win", 1), (1, 5, "repeated_price", 1),
                          (2, 0, "orphan_bid", 1)]
    assert sorted((r.auction_id, r.bid_number) for r in C.passed_bids(flagged).collect()) == [(1, 0), (1, 1)]


def test_clean_bids_job_replaces_table_and_is_stable(spark, sf001, scratch):
    from gavel.plans import analysis

    first = analysis.clean_bids_job(spark, sf001, out_dir=scratch)
    rows = sorted(tuple(r) for r in first.collect())
    rerun = sorted(tuple(r) for r in C.clean_bids(spark.read.parquet(f"{scratch}/bid_history")).collect())
    assert rows == rerun
    again = analysis.clean_bids_job(spark, sf001, out_dir=scratch)
    assert sorted(tuple(r) for r in again.collect()) == rows


def test_ranks_match_a_plain_window(spark):
    from pyspark.sql import Window

    from gavel.operators.ordering import rank_within, with_previous, with_row_before

    # Made-up skewed rows: one hot key holds most rows, all within one second range.
    rows = [("hot", 1000 + i % 7, i) for i in range(3000)] + [(f"k{i}", i, i) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, s long, t long")
    ranked = rank_within(df, ["k"], "s", "r", 2.0, tiebreak=[F.col("t")])
    plain = df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy("s", "t")) - 1)
    assert sorted(tuple(r) for r in ranked.select("k", "s", "t", "r").collect()) == \
        sorted(tuple(r) for r in plain.select("k", "s", "t", "r").collect())
    order = {row.r: row.t for row in plain.filter(F.col("k") == "hot").collect()}
    prev = with_previous(ranked, ["k"], "r", ["t"], n=2).filter(F.col("k") == "hot")
    assert {row.r: (row.prev1_t, row.prev2_t) for row in prev.collect()} == \
        {r: (order.get(r - 1), order.get(r - 2)) for r in range(3000)}
    # Every third value is missing, and most blocks of 1,000 positions are empty.
    gaps = spark.range(200).selectExpr("id % 2 AS k", "id * id AS s", "nullif(id % 3, 0) AS v")
    before = with_row_before(gaps, ["k"], "s", ["s", "v"], 1000.0)
    assert {(r.k, r.s): (r.v, r.before_s, r.before_v) for r in before.collect()} == {
        (i % 2, i * i): (i % 3 or None, (i - 2) ** 2 if i > 1 else None, (i - 2) % 3 or None if i > 1 else None)
        for i in range(200)}


def test_write_date_dimension(spark, scratch):
    from gavel.plans.dates import write_date_dimension

    table = write_date_dimension(spark, out_dir=scratch, start="2024-12-28", days=5)
    rows = {r.date_dim_id: (r.day_name, r.year_actual, r.weekend_indr) for r in table.collect()}
    assert rows == {20241228: ("Saturday ", 2024, True), 20241229: ("Sunday   ", 2024, True),
                    20241230: ("Monday   ", 2025, False), 20241231: ("Tuesday  ", 2025, False),
                    20250101: ("Wednesday", 2025, False)}


def test_nested_markup_and_references(spark):
    """Made-up pages whose elements hold others of the same name."""
    page = ('<html><body><span class="won_price"><span>$</span>0.16</span><b class="won_username">Ren&eacute; &#233;</b>'
            '<div class="price-breakdown"><div>Value</div><div class="float-right">$20.00</div></div></body></html>')
    out = K.auction_outcomes(K.page_facts(snapshots(spark, [page]))).collect()[0]
    assert (out.winner, out.win_price, out.actual_price) == ("Ren\u00e9 \u00e9", Decimal("0.16"), Decimal("20.00"))


def test_a_card_takes_nothing_from_the_next(spark):
    cards = ('<html><div class="auction-item-wrapper normal"><div><a href="x">x</a></div><h3>$0.50</h3></div>'
             '<div class="auction-item-wrapper featured"><h2 class="time bold">00:01:00</h2></div></html>')
    pages = spark.createDataFrame([(1, T0, "https://h.test/", cards)],
                                  "poll_seq long, retrieval_time timestamp, base_url string, html string")
    assert [tuple(r) for r in S.listing_cards(pages).collect()] == [
        (1, 0, "https://h.test/x", Decimal("0.50"), None)]
