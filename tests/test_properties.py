"""Properties of bid cleaning on generated tables, checked against a plain-Python version."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gavel.operators import cleaning as C
from gavel.schemas import BID_HISTORY

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)

# Made-up bids: few auctions, prices and bidders so that copies and ties are common.
bid = st.tuples(
    st.integers(1, 3),                                  # auction_id
    st.integers(0, 5),                                  # bid_number
    st.sampled_from(["a", "A", " a", "b\t", "zoë"]),    # bidder
    st.integers(1, 6),                                  # price in cents
    st.sampled_from(["Single Bid", "BidOMatic"]),       # bid_method
    st.one_of(st.none(), st.integers(0, 10)),           # seconds_remaining
    st.integers(0, 3),                                  # seconds after T0
    st.booleans(),                                      # lock_state
)


def to_row(b):
    a, n, who, cents, method, sr, secs, lock = b
    return (a, n, who, Decimal(cents) / 100, method, sr, T0 + dt.timedelta(seconds=secs), lock)


def brute_clean(rows):
    def key(r):
        a, n, who, price, method, sr, t, lock = r
        return (t, sr is None, n, who.encode(), method.encode(), lock, -1 if sr is None else sr)
    best = {}
    for r in rows:
        k = (r[0], r[3])
        if k not in best or key(r) < key(best[k]):
            best[k] = r
    out = []
    for a in {k[0] for k in best}:
        prices = sorted(p for (x, p) in best if x == a)
        for i, p in enumerate(prices):
            r = best[(a, p)]
            out.append((r[0], i, *r[2:]))
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bid, min_size=1, max_size=25))
def test_clean_bids_properties(spark, bids):
    rows = [to_row(b) for b in bids]
    df = spark.createDataFrame(rows + rows[:3], BID_HISTORY)  # exact repeats included
    cleaned = [tuple(r) for r in C.clean_bids(df).collect()]
    keys = [(r[0], r[3]) for r in cleaned]
    assert len(keys) == len(set(keys))
    for a in {k[0] for k in keys}:
        numbers = sorted((r[3], r[1]) for r in cleaned if r[0] == a)
        assert [n for _, n in numbers] == list(range(len(numbers)))
    assert sorted(cleaned, key=repr) == brute_clean(rows)
    again = [tuple(r) for r in C.clean_bids(spark.createDataFrame(cleaned, BID_HISTORY)).collect()]
    assert sorted(again, key=repr) == sorted(cleaned, key=repr)


# Made-up link logs: few links and kinds, so re-admissions and repeats are common.
event = st.tuples(st.sampled_from(["l1", "l2", "L1"]), st.sampled_from(["seen", "seen", "started", "completed"]))


def replay_links(events):
    in_flight, admitted, last_admit, started_after = set(), [], {}, {}
    for eid, link, kind in events:
        if kind == "seen" and link not in in_flight:
            in_flight.add(link)
            admitted.append(eid)
            last_admit[link] = eid
            started_after[link] = False
        elif kind == "completed":
            in_flight.discard(link)
        elif kind == "started" and link in last_admit:
            started_after[link] = True
    return admitted, {link: (last_admit[link], started_after[link]) for link in in_flight}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=30), st.integers(0, 5))
def test_link_admissions_match_the_state_machine(spark, events, repeats):
    from gavel.operators import links as L
    from gavel.schemas import LINK_EVENTS

    numbered = [(i + 1, link, kind) for i, (link, kind) in enumerate(events)]
    rows = [(eid, eid // 3, T0, link, kind) for eid, link, kind in numbered]
    df = spark.createDataFrame(rows + rows[:repeats], LINK_EVENTS)  # repeated event ids included
    admitted, in_flight = replay_links(numbered)
    assert sorted(r.event_id for r in L.admissions(df).collect()) == admitted
    got = {r.auction_link: (r.admitted_event_id, r.started) for r in L.in_flight_links(df).collect()}
    assert got == in_flight
