"""Page capture compared with a plain-Python replay of each watch (brute force)."""

from __future__ import annotations

import collections
import datetime as dt

import duckdb
import pytest

from gavel.plans import capture
from tests.brute_pages import page_state, replay_watch


def _utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def _watches(data_dir):
    rows = duckdb.sql(f"SELECT collector_id, auction_link, poll_seq, retrieval_time, html "
                      f"FROM read_parquet('{data_dir}/auction_snapshots.parquet')").fetchall()
    w = collections.defaultdict(list)
    for c, link, seq, t, html in rows:
        w[(c, link)].append((seq, _utc(t), html))
    return w


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_bid_history_matches_replay(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = set()
    for (c, link), polls in _watches(data_dir).items():
        bids, _ = replay_watch(polls)
        for b in bids:
            expected.add((c, link, b["bid_number"], b["bidder"], b["price"], b["bid_method"],
                          b["seconds_remaining"], b["retrieval_time"], b["lock_state"]))
    got = {(r.collector_id, r.auction_link, r.bid_number, r.bidder, r.price, r.bid_method,
            r.seconds_remaining, r.retrieval_time, r.lock_state)
           for r in capture.capture_bid_history(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_outcomes_match_replay(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = set()
    for (c, link), polls in _watches(data_dir).items():
        _, out = replay_watch(polls)
        if out:
            expected.add((c, link, out["winner"], out["win_price"], out["actual_price"], out["voucher"],
                          out["bidomatic_on"], out["closed_poll_seq"]))
    got = {(r.collector_id, r.auction_link, r.winner, r.win_price, r.actual_price, r.voucher,
            r.bidomatic_on, r.closed_poll_seq)
           for r in capture.capture_auction_outcomes(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_page_phases_match_parser(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = {}
    for (c, link), polls in _watches(data_dir).items():
        for seq, t, html in polls:
            st = page_state(html)
            expected[(c, link, seq)] = (st["phase"], st.get("timer"), st.get("lock"), st.get("reason"))
    got = {}
    for r in capture.page_states(spark, data_dir).collect():
        got[(r.collector_id, r.auction_link, r.poll_seq)] = (r.phase, r.timer_seconds, r.lock_state)
    assert {k: v[:3] for k, v in expected.items()} == got
    bad = {(r.collector_id, r.auction_link, r.poll_seq): r.reason
           for r in capture.quarantine_bad_snapshots(spark, data_dir).collect()}
    assert bad == {k: v[3] for k, v in expected.items() if v[0] == "bad"}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_collector_capture_rate_matches_replay(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    polls, bad, bids = collections.Counter(), collections.Counter(), collections.Counter()
    for (c, link), rows in _watches(data_dir).items():
        distinct = {}
        for seq, t, html in rows:
            distinct.setdefault(seq, (t, html))
        for seq, (t, html) in distinct.items():
            hour = t.replace(minute=0, second=0, microsecond=0)
            polls[(c, hour)] += 1
            bad[(c, hour)] += page_state(html)["phase"] == "bad"
        for b in replay_watch(rows)[0]:
            bids[(c, b["retrieval_time"].replace(minute=0, second=0, microsecond=0))] += 1
    expected = {(c, h, n, bad[(c, h)], bids.get((c, h), 0)) for (c, h), n in polls.items()}
    got = {(r.collector_id, r.hour_start, r.polls, r.bad_polls, r.bids_captured)
           for r in capture.collector_capture_rate(spark, data_dir).collect()}
    assert got == expected
