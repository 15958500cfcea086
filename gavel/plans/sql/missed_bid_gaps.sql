WITH finals AS (SELECT auction_id, max(win_price) AS final FROM auction GROUP BY ALL),
prices AS (
  SELECT auction_id, final, CAST(unnest(range(1, CAST(final * 100 AS BIGINT) + 1)) / 100.0 AS DECIMAL(12,2)) AS price FROM finals),
lost AS (
  SELECT p.*, CAST(p.price * 100 AS BIGINT) - row_number() OVER (PARTITION BY p.auction_id ORDER BY p.price) AS island
  FROM prices p ANTI JOIN dedup_bids b ON p.auction_id = b.auction_id AND p.price = b.price),
runs AS (
  SELECT auction_id, any_value(final) AS final, min(price) AS from_price, max(price) AS to_price, count(*) AS missed
  FROM lost GROUP BY auction_id, island)
SELECT r.auction_id, from_price, to_price, missed, a.retrieval_time AS after_time, b.retrieval_time AS before_time,
       CASE WHEN from_price = 0.01 AND to_price = final THEN 'all' WHEN from_price = 0.01 THEN 'start'
            WHEN to_price = final THEN 'end' ELSE 'middle' END AS place
FROM runs r
LEFT JOIN dedup_bids a ON a.auction_id = r.auction_id AND a.price = r.from_price - 0.01 AND from_price > 0.01
LEFT JOIN dedup_bids b ON b.auction_id = r.auction_id AND b.price = r.to_price + 0.01 AND to_price < final
