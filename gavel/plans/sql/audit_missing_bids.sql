SELECT a.auction_id, CAST(round(a.win_price * 100) AS BIGINT) AS expected,
       coalesce(c.captured, 0)::BIGINT AS captured,
       CAST(round(a.win_price * 100) AS BIGINT) - coalesce(c.captured, 0)::BIGINT AS missing
FROM (SELECT auction_id, max(win_price) AS win_price FROM auction GROUP BY auction_id) a
LEFT JOIN (SELECT auction_id, count(DISTINCT price) AS captured FROM bid_history GROUP BY auction_id) c USING (auction_id)
