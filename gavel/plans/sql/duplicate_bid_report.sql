WITH whole AS (
  SELECT auction_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM bid_history) GROUP BY auction_id
)
SELECT h.auction_id, h.rows_stored, h.distinct_prices,
       h.rows_stored - h.distinct_prices AS duplicate_rows,
       h.rows_stored - w.distinct_rows::BIGINT AS exact_repeats
FROM (SELECT auction_id, count(*)::BIGINT AS rows_stored, count(DISTINCT price)::BIGINT AS distinct_prices
      FROM bid_history GROUP BY auction_id) h
JOIN whole w USING (auction_id)
WHERE h.rows_stored > h.distinct_prices
