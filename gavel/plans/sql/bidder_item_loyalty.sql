WITH pairs AS (
  SELECT b.bidder, a.item_id, count(*) AS n
  FROM dedup_bids b JOIN merged_auctions a USING (auction_id) GROUP BY b.bidder, a.item_id
)
SELECT bidder, sum(n)::BIGINT AS bids, count(*)::BIGINT AS items,
       arg_min(item_id, (-n, item_id)) AS top_item_id,
       max(n)::DOUBLE / sum(n) AS top_item_share
FROM pairs GROUP BY bidder
