WITH b AS (SELECT bidder, auction_id, price, CAST(epoch(retrieval_time) AS BIGINT) AS s FROM dedup_bids),
g AS (SELECT *, CASE WHEN lag(s) OVER w IS NULL OR s - lag(s) OVER w > 1800 THEN 1 ELSE 0 END AS start
      FROM b WINDOW w AS (PARTITION BY bidder ORDER BY s, auction_id, price)),
n AS (SELECT *, sum(start) OVER (PARTITION BY bidder ORDER BY s, auction_id, price
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM g)
SELECT bidder, CAST(session AS INTEGER) AS session, to_timestamp(min(s)) AS session_start,
       to_timestamp(max(s)) AS session_end, max(s) - min(s) AS duration_seconds,
       count(*)::BIGINT AS bids, count(DISTINCT auction_id)::BIGINT AS auctions
FROM n GROUP BY bidder, session
