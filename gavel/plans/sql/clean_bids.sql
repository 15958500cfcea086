SELECT auction_id,
       CAST(row_number() OVER (PARTITION BY auction_id ORDER BY price) - 1 AS INTEGER) AS bid_number,
       bidder, price, bid_method, seconds_remaining, retrieval_time, lock_state
FROM dedup_bids
