"""The history update, the check of a written lake, the capture funnel and the bidder segments."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from gavel.operators import bidders, cleaning, segments
from gavel.plans import analysis, capture, history, links
from tests.frames import duck


def test_update_adds_captured_auctions_once(spark, sf001, scratch):
    rows = {r.auction_id: r for r in history.update_auction_history(spark, sf001, out_dir=scratch).collect()}
    records = capture.auction_records(spark, sf001).collect()
    stored = {r.auction_id for r in spark.read.parquet(f"{sf001}/auction.parquet").collect()}
    prices = defaultdict(set)
    for r in spark.read.parquet(f"{sf001}/bid_history.parquet").collect():
        prices[r.auction_id].add(r.price)
    for r in records:
        prices[r.auction_id] |= {b.price for b in r.bids}
    assert records and rows.keys() == stored | {r.auction_id for r in records}
    for i, r in rows.items():
        assert (r.in_stored, r.in_pages) == (i in stored, any(i == x.auction_id for x in records))
        assert r.captured == len(prices[i])
        assert r.missing == (None if r.win_price is None else int(r.win_price * 100) - len(prices[i]))
    # The merged tables are clean: reading them as the stored ones changes nothing.
    merged = {name: spark.read.parquet(f"{scratch}/{name}") for name in ("auction", "bid_history")}
    for name, table in merged.items():
        table.write.parquet(f"{scratch}/again/{name}.parquet")
    spark.read.parquet(f"{sf001}/auction_snapshots.parquet").write.parquet(f"{scratch}/again/auction_snapshots.parquet")
    history.update_auction_history(spark, f"{scratch}/again", out_dir=f"{scratch}/second")
    for name, table in merged.items():
        again = spark.read.parquet(f"{scratch}/second/{name}")
        assert again.count() == table.count() and again.exceptAll(table).isEmpty()
    assert not spark.read.parquet(f"{scratch}/user_summary").isEmpty()
    assert not spark.read.parquet(f"{scratch}/item_summary").isEmpty()


def test_activity_of_clean_bids_needs_no_second_cleaning(spark):
    # Made-up bids of 3 bidders in 2 auctions: missed prices, and every fifth bid stored once more, later.
    stored = spark.range(240).selectExpr(
        "id % 2 AS auction_id", "int(id) AS bid_number", "concat('b', id * id % 3) AS bidder",
        "CAST((id - if(id % 5 = 0, 2, 0)) * 0.01 + 1 AS decimal(12,2)) AS price",
        "if(id % 4 = 0, 'BidOMatic', 'Single Bid') AS bid_method", "int(NULL) AS seconds_remaining",
        "timestamp_seconds(1772445600 + id * 1000) AS retrieval_time", "false AS lock_state")
    cleaned = cleaning.clean_bids(stored)
    assert cleaned.count() < stored.count()
    whole, again = bidders.daily_activity(stored), bidders.daily_activity(cleaned, cleaned=True)
    assert again.count() == whole.count() and again.exceptAll(whole).isEmpty()


def test_funnel_flags_follow_the_single_reports(spark, sf001):
    def ids(rows):
        catalog = {r.auction_link: r.auction_id for r in links.auction_catalog(spark, sf001).collect()}
        return {catalog[r.auction_link] for r in rows.collect()} - {None}

    events = spark.read.parquet(f"{sf001}/link_events.parquet")
    states = capture.page_states(spark, sf001)
    expected = {
        "listed": ids(links.listing_cards(spark, sf001)), "watchlisted": ids(links.watchlist_cards(spark, sf001)),
        "watched": ids(states), "closed": ids(states.filter("phase = 'closed'")),
        "stored": {r[0] for r in duck(sf001).sql("SELECT auction_id FROM auction").fetchall()},
        **{kind: ids(events.filter(events.kind == kind)) for kind in ("seen", "started", "completed")}}
    rows = links.auction_capture_funnel(spark, sf001).collect()
    assert len({r.auction_id for r in rows}) == len(rows)
    for step, found in expected.items():
        assert {r.auction_id for r in rows if r[step]} == found


def _segments(spark, scores: list[tuple], k: int):
    schema = "bidder string, " + ", ".join(f"{s} double" for s in segments.SCORES)
    assigned = segments.assign_segments(spark.createDataFrame(scores, schema), k)
    profiles = segments.segment_profiles(assigned)
    found = {r.bidder: r for r in segments.distances(assigned, profiles).collect()}
    return found, {r.segment: r for r in profiles.collect()}


def test_few_different_bidders_are_segments_of_their_own(spark):
    none, one = (None,) * 10, (1.0,) * 10
    found, _ = _segments(spark, [("a", *none), ("b", *(0.0,) * 10), ("c", *one), ("d", *one)], 4)
    assert found["a"].segment == found["b"].segment != found["c"].segment == found["d"].segment
    assert all(r.distance == 0 for r in found.values())
    assert _segments(spark, [], 4)[0] == {}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_bidders_lie_nearest_to_their_own_segment(spark, request, scratch, folder):
    rows = analysis.bidder_segments(spark, request.getfixturevalue(folder), out_dir=scratch).collect()
    centres = {r.segment: r for r in spark.read.parquet(f"{scratch}/segments").collect()}
    scores = {r.bidder: r for r in spark.read.parquet(f"{scratch}/cohort_z_scores").collect()}
    assert len(rows) == len(scores) and {r.segment for r in rows} == set(range(4)) == centres.keys()
    for r in rows:
        away = {s: math.dist([scores[r.bidder][c] or 0.0 for c in segments.SCORES], [centre[c] for c in segments.SCORES])
                for s, centre in centres.items()}
        assert math.isclose(r.distance, away[r.segment], abs_tol=1e-9)
        assert r.distance <= 1.01 * min(away.values()) + 1e-9
