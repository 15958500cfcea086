WITH limits AS (SELECT auction_id, max(win_price) AS max_win FROM auction GROUP BY auction_id),
flagged AS (
  SELECT h.auction_id,
         row_number() OVER (PARTITION BY h.auction_id, h.price ORDER BY h.retrieval_time) > 1 AS repeated,
         l.max_win IS NULL AS orphan,
         coalesce(h.price > l.max_win, false) AS above
  FROM bid_history h LEFT JOIN limits l USING (auction_id)
),
rules AS (SELECT * FROM (VALUES ('repeated_price'), ('orphan_bid'), ('price_above_win')) r(rule)),
hits AS (
  SELECT 'repeated_price' AS rule, auction_id FROM flagged WHERE repeated
  UNION ALL SELECT 'orphan_bid', auction_id FROM flagged WHERE orphan
  UNION ALL SELECT 'price_above_win', auction_id FROM flagged WHERE above
)
SELECT r.rule, count(h.auction_id)::BIGINT AS offending_rows, count(DISTINCT h.auction_id)::BIGINT AS offending_auctions
FROM rules r LEFT JOIN hits h USING (rule) GROUP BY r.rule
