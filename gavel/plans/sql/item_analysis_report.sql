SELECT item_id, item_name, voucher, count(*)::BIGINT AS count_auctions,
  min(win_price) AS min_win_price, max(win_price) AS max_win_price, avg(win_price::DOUBLE) AS avg_win_price, stddev_samp(win_price::DOUBLE) AS stddev_win_price,
  min(actual_price) AS min_actual_price, max(actual_price) AS max_actual_price, avg(actual_price::DOUBLE) AS avg_actual_price, stddev_samp(actual_price::DOUBLE) AS stddev_actual_price,
  min(price_when_locked) AS min_price_when_locked, max(price_when_locked) AS max_price_when_locked, avg(price_when_locked::DOUBLE) AS avg_price_when_locked, stddev_samp(price_when_locked::DOUBLE) AS stddev_price_when_locked,
  min(count_total_bids) AS min_count_total_bids, max(count_total_bids) AS max_count_total_bids, avg(count_total_bids::DOUBLE) AS avg_count_total_bids, stddev_samp(count_total_bids::DOUBLE) AS stddev_count_total_bids,
  min(count_single_bid) AS min_count_single_bid, max(count_single_bid) AS max_count_single_bid, avg(count_single_bid::DOUBLE) AS avg_count_single_bid, stddev_samp(count_single_bid::DOUBLE) AS stddev_count_single_bid,
  min(count_bidomatic) AS min_count_bidomatic, max(count_bidomatic) AS max_count_bidomatic, avg(count_bidomatic::DOUBLE) AS avg_count_bidomatic, stddev_samp(count_bidomatic::DOUBLE) AS stddev_count_bidomatic,
  min(count_winner_bids) AS min_count_winner_bids, max(count_winner_bids) AS max_count_winner_bids, avg(count_winner_bids::DOUBLE) AS avg_count_winner_bids, stddev_samp(count_winner_bids::DOUBLE) AS stddev_count_winner_bids,
  min(duration) AS min_duration, max(duration) AS max_duration, avg(duration::DOUBLE) AS avg_duration,
  min(duration_when_locked) AS min_duration_when_locked, max(duration_when_locked) AS max_duration_when_locked, avg(duration_when_locked::DOUBLE) AS avg_duration_when_locked,
  coalesce(min(actual_price) = max(actual_price), true) AS is_actual_price_stable,
  round(sum(CASE WHEN bidomatic_on THEN 1 ELSE 0 END)::DECIMAL(20,6) / count(*), 3)::DOUBLE AS bidomatic_on_ratio,
  round(sum(CASE WHEN is_auction_locked THEN 1 ELSE 0 END)::DECIMAL(20,6) / count(*), 3)::DOUBLE AS auctions_locked_ratio
FROM summary
WHERE winner IS NOT NULL AND winner <> 'No Winner'
GROUP BY item_id, item_name, voucher
ORDER BY item_id, voucher DESC NULLS FIRST, item_name
