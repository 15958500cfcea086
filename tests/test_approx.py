"""Approximate item statistics checked against exact values computed in DuckDB."""

from __future__ import annotations

import math

import pytest

from gavel.plans import analysis
from gavel.plans import sql as reference
from tests.frames import duck


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_quantiles_within_rank_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    head, _ = reference.statement("merge_auctions").rsplit("FROM merged_auctions", 1)
    won = con.sql(head + "FROM won").fetchall()
    values = {}
    for row in won:
        values.setdefault(row[1], []).append(float(row[5]))
    got = {r.item_id: r for r in analysis.item_win_price_quantiles_approx(spark, data_dir).collect()}
    assert set(got) == set(values)
    for item, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[item].auctions == n
        for q, v in ((0.5, got[item].p50_win_price), (0.9, got[item].p90_win_price)):
            lo = vs[max(0, math.floor((q - 0.01) * (n - 1)))]
            hi = vs[min(n - 1, math.ceil((q + 0.01) * (n - 1)))]
            assert lo <= float(v) <= hi, (item, q, float(v), lo, hi)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_distinct_bidders_estimate(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = dict(((i, (b, d)) for i, b, d in duck(data_dir).sql(
        "WITH items AS (SELECT auction_id, min(item_id) AS item_id FROM auction GROUP BY auction_id) "
        "SELECT item_id, count(DISTINCT (h.auction_id, h.price)), count(DISTINCT h.bidder) "
        "FROM bid_history h JOIN items USING (auction_id) GROUP BY item_id").fetchall()))
    got = {r.item_id: (r.bids, r.approx_bidders) for r in analysis.item_distinct_bidders_approx(spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert all(got[i][0] == exact[i][0] for i in exact)
    close = sum(abs(got[i][1] - exact[i][1]) <= 0.05 * exact[i][1] for i in exact)
    assert close >= 0.95 * len(exact)
