WITH a AS (SELECT DISTINCT auction_id, CAST(reverse(CAST(auction_id AS VARCHAR)) AS BIGINT) AS r FROM auction),
o AS (SELECT regexp_extract(path, '^(bid_history|auctions)/([0-9]+)\.csv$', 1) AS prefix,
             CAST(regexp_extract(path, '^(bid_history|auctions)/([0-9]+)\.csv$', 2) AS BIGINT) AS r
      FROM lake_objects WHERE regexp_matches(path, '^(bid_history|auctions)/([0-9]+)\.csv$'))
SELECT r AS reversed_key, 'missing_bid_object' AS problem, auction_id FROM a
  WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.r = a.r AND o.prefix = 'bid_history')
UNION ALL
SELECT r, 'missing_auction_object', auction_id FROM a
  WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.r = a.r AND o.prefix = 'auctions')
UNION ALL
SELECT DISTINCT r, 'no_auction', CAST(NULL AS BIGINT) FROM o WHERE r NOT IN (SELECT r FROM a)
UNION ALL
SELECT CAST(regexp_extract(path, '^bid_history/_tmp/([0-9]+)\.csv\.part$', 1) AS BIGINT), 'leftover', CAST(NULL AS BIGINT)
FROM lake_objects WHERE regexp_matches(path, '^bid_history/_tmp/([0-9]+)\.csv\.part$')
