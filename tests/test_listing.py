"""Listing pages and link splitting compared with a DOM-based replay (brute force)."""

from __future__ import annotations

import collections
import datetime as dt

import duckdb
import pytest

from gavel.plans import links
from tests.brute_pages import listing_cards, passes_watchlist, split_link


def _pages(data_dir):
    rows = duckdb.sql(f"SELECT poll_seq, retrieval_time, base_url, html "
                      f"FROM read_parquet('{data_dir}/listing_snapshots.parquet')").fetchall()
    return [(seq, t.astimezone(dt.timezone.utc).replace(tzinfo=None), base, html) for seq, t, base, html in rows]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_cards_and_discovery(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cards, first, times = set(), {}, collections.Counter()
    for seq, t, base, html in _pages(data_dir):
        for pos, link, price, seconds in listing_cards(base, html):
            cards.add((seq, pos, link, price, seconds))
            if passes_watchlist(price, seconds):
                times[link] += 1
                if link not in first or seq < first[link][0]:
                    first[link] = (seq, t)
    got_cards = {tuple(r) for r in links.listing_cards(spark, data_dir).collect()}
    assert got_cards == cards
    watch = {tuple(r) for r in links.watchlist_cards(spark, data_dir).collect()}
    assert watch == {c for c in cards if passes_watchlist(c[3], c[4])}
    expected = {(link, *split_link(link), first[link][0], first[link][1], n) for link, n in times.items()}
    assert {tuple(r) for r in links.discover_new_links(spark, data_dir).collect()} == expected


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_catalog_covers_every_link(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    seen = {r[0] for r in duckdb.sql(f"SELECT auction_link FROM read_parquet('{data_dir}/auction_snapshots.parquet') "
                                     f"UNION SELECT auction_link FROM read_parquet('{data_dir}/link_events.parquet')"
                                     ).fetchall()}
    for _, _, base, html in _pages(data_dir):
        seen.update(link for _, link, _, _ in listing_cards(base, html))
    expected = {(link, *split_link(link), split_link(link)[0] is None) for link in seen}
    assert {tuple(r) for r in links.auction_catalog(spark, data_dir).collect()} == expected
