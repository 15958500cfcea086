"""Page texts, the word index, the thinned archive, the daily report and bidder strength."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

import pytest

from gavel.functions.page_text import visible_text
from gavel.operators.archive import differing_rows
from gavel.operators.strength import bidder_strength
from gavel.plans import analysis, capture, links, search
from tests.frames import duck


@pytest.mark.parametrize("page, text", [
    ("<html><head><title>T</title><body>a<b>b</b>c &amp;&nbsp;d<!-- x > y -->e</html>", "a b c & d e"),
    ("<title>T</title>plain <p hidden>gone<p>kept", "plain kept"),
    ("<ul><li style='color: red; DISPLAY : none'>gone<li>kept</ul>", "kept"),
    ("<table><tr><td hidden>gone<td>kept<tr><td>more</table>", "kept more"),
    ("<div hidden><span>gone</div>kept", "kept"),
    ("<b hidden>gone<p>gone</b>kept</p>", "kept"),
    ("<b><span hidden>gone</b>kept", "kept"),
    ("<div style='display: block'>kept</div><div style='x-display: none'>too</div>", "kept too"),
    ("<script>if (a < b) '</p>'</script>a < b<template><p>gone</template>", "a < b"),
    ("<a title='1 > 0'>kept</a><img hidden>too", "kept too"),
    ("kept<a title=\"cut > off", "kept"), ("kept<", "kept"), ("kept</di", "kept"), ("", ""), ("<svg hidden/>kept", "kept"),
    ("<noscript>kept</noscript>", ""), ("x<noscript>kept</noscript>", "x kept"),
    ("<textarea><b>&lt;</textarea>", "<b><"), ("<ul><li hidden>gone<ul></li>gone</ul></ul>kept", "kept"),
])
def test_visible_text(page, text):
    assert visible_text(page) == text


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_search_index_finds_every_word(spark, request, scratch, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    texts = search.auction_page_texts(spark, data_dir).collect()
    pages = {(r.kind, r.collector_id, r.link, r.poll_seq): r for r in texts}
    assert len(pages) == len(texts) == con.sql(
        "SELECT count(DISTINCT (collector_id, auction_link, poll_seq)) FROM auction_snapshots").fetchall()[0][0] + con.sql(
        "SELECT count(*) FROM listing_snapshots").fetchall()[0][0]
    want: dict[tuple, bool] = defaultdict(bool)

    def add(auction, text, named=False):
        letters = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in (text or "").lower())
        for word in letters.split():
            if auction is not None and any(unicodedata.category(c)[0] == "L" for c in word):
                want[word, auction] |= named

    for auction, item, winner, voucher in con.sql("SELECT auction_id, item_name, winner, voucher FROM auction").fetchall():
        add(auction, item, True)
        add(auction, None if winner == "No Winner" else winner)
        add(auction, voucher)
    for row in con.sql("SELECT DISTINCT auction_id, bidder FROM bid_history").fetchall():
        add(*row)
    names = {r.auction_link: r.item_name for r in links.auction_catalog(spark, data_dir).collect()}
    for r in capture.page_states(spark, data_dir).collect():
        page = pages["auction", r.collector_id, r.auction_link, r.poll_seq]
        add(page.auction_id, names[r.auction_link], True)
        if r.phase != "bad":
            add(page.auction_id, page.text)
    rows = search.auction_search_index(spark, data_dir, out_dir=scratch).collect()
    often = Counter(word for word, _ in want)
    assert len(rows) == len(want)
    assert {(r.word, r.auction_id): (r.in_item_name, r.auctions_with_word) for r in rows} == {
        key: (named, often[key[0]]) for key, named in want.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_thinned_archive_keeps_what_bids_rest_on(spark, request, scratch, folder):
    data_dir = request.getfixturevalue(folder)
    kept = {(r.collector_id, r.auction_link, r.poll_seq): r.reason
            for r in capture.thin_page_archive(spark, data_dir, out_dir=f"{scratch}/first").collect()}
    watches = defaultdict(list)
    for r in capture.polls_until_close(spark, data_dir).collect():
        watches[r.collector_id, r.auction_link].append((r.poll_seq, r.phase))
    new = {(r.collector_id, r.auction_link, r.poll_seq) for r in capture.first_seen_bids(spark, data_dir).collect()}
    want = {}
    for watch, polls in watches.items():
        last = None
        for poll, phase in sorted(polls):
            if (*watch, poll) in new:
                want[*watch, poll] = "bid"
                if last:
                    want.setdefault(last, "timer")
            if phase == "live":
                last = (*watch, poll)
            elif phase == "closed":
                want[*watch, poll] = "outcome"
    assert kept == want
    # Thinning the kept pages again drops none.
    spark.read.parquet(f"{scratch}/first/pages").write.parquet(f"{scratch}/auction_snapshots.parquet")
    assert capture.thin_page_archive(spark, scratch, out_dir=f"{scratch}/second").count() == len(kept)


def test_differing_rows_counts_copies(spark):
    rows = [spark.createDataFrame(r, "a int, b string") for r in ([(1, None), (1, None), (2, "x")], [(1, None), (3, "x")])]
    assert differing_rows(*rows) == 3 and differing_rows(rows[0], rows[0]) == 0


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_strength_solves_its_equation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = {r.bidder: r for r in analysis.bidder_strength(spark, data_dir).collect()}
    winners = {r.auction_id: r.winner.strip(" \t\r\n") for r in analysis.merge_auctions(spark, data_dir).collect()
               if r.winner not in (None, "No Winner")}
    bids = {(r.auction_id, r.bidder.strip(" \t\r\n")) for r in analysis.clean_bids(spark, data_dir).collect() if r.auction_id in winners}
    lost = Counter((bidder, winners[auction]) for auction, bidder in bids if bidder != winners[auction])
    losses = Counter()
    for (bidder, _), n in lost.items():
        losses[bidder] += n
    names = {bidder for _, bidder in bids} | set(winners.values())
    assert {b: (r.wins, r.losses) for b, r in rows.items()} == {b: (list(winners.values()).count(b), losses[b]) for b in names}
    score = dict.fromkeys(names, 1 / len(names))
    for _ in range(200):
        idle = sum(s for b, s in score.items() if not losses[b])
        gained = Counter()
        for (bidder, winner), n in lost.items():
            gained[winner] += score[bidder] * n / losses[bidder]
        score = {b: 0.15 / len(names) + 0.85 * (gained[b] + idle / len(names)) for b in names}
    assert all(math.isclose(rows[b].score, s, rel_tol=5e-4) for b, s in score.items())


def test_strength_without_auctions(spark):
    auctions = spark.createDataFrame([], "auction_id long, winner string")
    assert bidder_strength(auctions, spark.createDataFrame([], "auction_id long, bidder string")).count() == 0
