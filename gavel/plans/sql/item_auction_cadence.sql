WITH ends AS (
  SELECT a.item_id, b.auction_id, max(b.retrieval_time) AS end_time, CAST(epoch(max(b.retrieval_time)) AS BIGINT) AS s
  FROM dedup_bids b JOIN merged_auctions a USING (auction_id) GROUP BY a.item_id, b.auction_id
),
g AS (SELECT *, s - lag(s) OVER (PARTITION BY item_id ORDER BY s, auction_id) AS gap FROM ends)
SELECT item_id, count(*)::BIGINT AS auctions, min(end_time) AS first_end, max(end_time) AS last_end,
       count(DISTINCT CAST(timezone('UTC', end_time) AS DATE))::BIGINT AS end_days,
       count(*)::DOUBLE / count(DISTINCT CAST(timezone('UTC', end_time) AS DATE)) AS auctions_per_end_day,
       avg(gap)::DOUBLE AS avg_gap_seconds, max(gap)::BIGINT AS max_gap_seconds
FROM g GROUP BY item_id
