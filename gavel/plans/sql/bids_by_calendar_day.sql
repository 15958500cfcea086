WITH first_seen AS (
  SELECT auction_id, price, arg_min(bidder, (retrieval_time, bidder)) AS bidder, min(retrieval_time) AS t
  FROM bid_history GROUP BY auction_id, price
)
SELECT CAST(timezone('UTC', t) AS DATE) AS date_actual,
       rpad(dayname(CAST(timezone('UTC', t) AS DATE)), 9, ' ') AS day_name,
       isodow(CAST(timezone('UTC', t) AS DATE)) IN (6, 7) AS weekend_indr,
       count(*)::BIGINT AS bids, count(DISTINCT auction_id)::BIGINT AS active_auctions,
       count(DISTINCT bidder)::BIGINT AS bidders
FROM first_seen GROUP BY 1, 2, 3
