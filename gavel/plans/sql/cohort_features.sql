SELECT bidder, count_bids, count_auctions, bidomatic_ratio, voucher_bid_ratio, active_days_ratio,
       bids_per_active_day, avg_bid_response_time_seconds, max_bid_response_time_seconds,
       bid_back_ratio, max_bid_ratio, sum_value_won_less_vouchers,
       sum_value_won_less_vouchers_per_auction, cost_bids_less_vouchers
FROM established
