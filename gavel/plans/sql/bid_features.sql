SELECT auction_id, price, bidder, retrieval_time, response_time_seconds, is_bid_back FROM features
