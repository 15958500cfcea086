SELECT bidder, duration_active, count_auctions FROM established
