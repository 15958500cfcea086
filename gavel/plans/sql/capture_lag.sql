WITH last AS (SELECT auction_id, max(retrieval_time) AS last_bid_time FROM bid_history GROUP BY auction_id),
o AS (SELECT CAST(regexp_extract(path, '^bid_history/([0-9]+)\.csv$', 1) AS BIGINT) AS r, last_modified
      FROM lake_objects WHERE regexp_matches(path, '^bid_history/([0-9]+)\.csv$'))
SELECT l.auction_id, l.last_bid_time, o.last_modified AS stored_time,
       CAST(epoch(o.last_modified) - epoch(l.last_bid_time) AS BIGINT) AS lag_seconds,
       CAST(hour(timezone('UTC', o.last_modified)) AS INTEGER) AS stored_hour
FROM last l JOIN o ON o.r = CAST(reverse(CAST(l.auction_id AS VARCHAR)) AS BIGINT)
