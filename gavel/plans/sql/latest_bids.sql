SELECT auction_id, bid_rank, price, bidder, bid_method FROM (
  SELECT auction_id, CAST(row_number() OVER (PARTITION BY auction_id ORDER BY price DESC) AS INTEGER) AS bid_rank,
         price, bidder, bid_method
  FROM dedup_bids) WHERE bid_rank <= 10
