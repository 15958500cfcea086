dedup_bids AS (
  SELECT * EXCLUDE (copy_rank) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY auction_id, price
      ORDER BY retrieval_time, seconds_remaining IS NULL, bid_number, bidder, bid_method,
               lock_state, seconds_remaining NULLS FIRST) AS copy_rank
    FROM bid_history) WHERE copy_rank = 1
),
merged_auctions AS (
  SELECT * EXCLUDE (copy_rank) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY auction_id
      ORDER BY voucher IS NULL, coalesce(bidomatic_on, false) DESC, winner IS NULL,
               item_id NULLS LAST, item_name NULLS LAST, auction_link NULLS LAST,
               winner NULLS LAST, win_price NULLS LAST, actual_price NULLS LAST,
               voucher NULLS LAST, bidomatic_on NULLS LAST) AS copy_rank
    FROM auction) WHERE copy_rank = 1
),
won AS (
  SELECT * FROM merged_auctions WHERE winner IS NOT NULL AND winner <> 'No Winner'
),
features AS (
  SELECT auction_id, price, bidder, bid_method, retrieval_time,
         CAST(epoch(retrieval_time) - epoch(lag(retrieval_time) OVER w) AS BIGINT) AS response_time_seconds,
         coalesce(lag(bidder, 2) OVER w IS NOT NULL AND lag(bidder, 2) OVER w = bidder
                  AND lag(bidder, 1) OVER w <> bidder, false) AS is_bid_back
  FROM dedup_bids
  WINDOW w AS (PARTITION BY auction_id ORDER BY price)
),
summary AS (
  SELECT a.*,
         CAST(epoch(s.last_t) - epoch(s.first_t) AS BIGINT) AS duration,
         coalesce(s.locked, false) AS is_auction_locked,
         CAST(epoch(s.first_locked) - epoch(s.first_t) AS BIGINT) AS duration_when_locked,
         s.price_when_locked,
         coalesce(s.n, 0)::BIGINT AS count_total_bids,
         coalesce(s.n_single, 0)::BIGINT AS count_single_bid,
         coalesce(s.n_auto, 0)::BIGINT AS count_bidomatic,
         coalesce(s.n_winner, 0)::BIGINT AS count_winner_bids
  FROM merged_auctions a LEFT JOIN (
    SELECT b.auction_id, min(b.retrieval_time) AS first_t, max(b.retrieval_time) AS last_t,
           min(CASE WHEN b.lock_state THEN b.retrieval_time END) AS first_locked,
           bool_or(b.lock_state) AS locked,
           min(CASE WHEN b.lock_state THEN b.price END) AS price_when_locked,
           count(*) AS n,
           count(*) FILTER (WHERE b.bid_method = 'Single Bid') AS n_single,
           count(*) FILTER (WHERE b.bid_method = 'BidOMatic') AS n_auto,
           count(*) FILTER (WHERE b.bidder = m.winner) AS n_winner
    FROM dedup_bids b LEFT JOIN merged_auctions m USING (auction_id)
    GROUP BY b.auction_id) s USING (auction_id)
),
users AS (
  SELECT f.bidder,
         count(*)::BIGINT AS count_bids,
         count(DISTINCT f.auction_id)::BIGINT AS count_auctions,
         CAST(epoch(max(f.retrieval_time)) - epoch(min(f.retrieval_time)) AS BIGINT) AS duration_active,
         avg(CASE WHEN f.bid_method = 'BidOMatic' THEN 1.0 ELSE 0.0 END)::DOUBLE AS bidomatic_ratio,
         avg(CASE WHEN m.voucher IS NOT NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS voucher_bid_ratio,
         (count(DISTINCT CAST(timezone('UTC', f.retrieval_time) AS DATE))::DOUBLE
           / (date_diff('day', min(CAST(timezone('UTC', f.retrieval_time) AS DATE)),
                        max(CAST(timezone('UTC', f.retrieval_time) AS DATE))) + 1)) AS active_days_ratio,
         count(*)::DOUBLE / count(DISTINCT CAST(timezone('UTC', f.retrieval_time) AS DATE)) AS bids_per_active_day,
         avg(f.response_time_seconds)::DOUBLE AS avg_bid_response_time_seconds,
         max(f.response_time_seconds)::BIGINT AS max_bid_response_time_seconds,
         avg(CASE WHEN f.is_bid_back THEN 1.0 ELSE 0.0 END)::DOUBLE AS bid_back_ratio
  FROM features f LEFT JOIN merged_auctions m USING (auction_id)
  GROUP BY f.bidder
),
bidder_share AS (
  SELECT p.bidder, max(p.n::DOUBLE / t.n) AS max_bid_ratio
  FROM (SELECT bidder, auction_id, count(*) AS n FROM features GROUP BY ALL) p
  JOIN (SELECT auction_id, count(*) AS n FROM features GROUP BY ALL) t USING (auction_id)
  GROUP BY p.bidder
),
wins AS (
  SELECT winner AS bidder,
         sum(actual_price - coalesce(TRY_CAST(nullif(regexp_extract(voucher, '([0-9]+)', 1), '') AS BIGINT), 0) * 0.50) AS value_won,
         sum(coalesce(TRY_CAST(nullif(regexp_extract(voucher, '([0-9]+)', 1), '') AS BIGINT), 0)) AS voucher_bids_won
  FROM merged_auctions WHERE winner IS NOT NULL GROUP BY winner
),
user_summary AS (
  SELECT u.bidder, u.count_bids, u.count_auctions, u.duration_active, u.bidomatic_ratio,
         u.voucher_bid_ratio, u.active_days_ratio, u.bids_per_active_day,
         u.avg_bid_response_time_seconds, u.max_bid_response_time_seconds, u.bid_back_ratio,
         s.max_bid_ratio,
         CAST(coalesce(w.value_won, 0) AS DECIMAL(12,2)) AS sum_value_won_less_vouchers,
         CAST(coalesce(w.value_won, 0) AS DECIMAL(12,2))::DOUBLE / u.count_auctions AS sum_value_won_less_vouchers_per_auction,
         CAST((u.count_bids - coalesce(w.voucher_bids_won, 0)) * 0.50 AS DECIMAL(12,2)) AS cost_bids_less_vouchers
  FROM users u JOIN bidder_share s USING (bidder) LEFT JOIN wins w USING (bidder)
),
moments AS (
  SELECT avg(count_bids::DOUBLE) AS avg_count_bids, stddev_samp(count_bids::DOUBLE) AS stddev_count_bids,
         avg(bidomatic_ratio) AS avg_bidomatic_ratio, stddev_samp(bidomatic_ratio) AS stddev_bidomatic_ratio,
         avg(voucher_bid_ratio) AS avg_voucher_bid_ratio, stddev_samp(voucher_bid_ratio) AS stddev_voucher_bid_ratio,
         avg(count_auctions::DOUBLE) AS avg_count_auctions, stddev_samp(count_auctions::DOUBLE) AS stddev_count_auctions,
         avg(active_days_ratio) AS avg_active_days_ratio, stddev_samp(active_days_ratio) AS stddev_active_days_ratio,
         avg(bids_per_active_day) AS avg_bids_per_active_day, stddev_samp(bids_per_active_day) AS stddev_bids_per_active_day,
         avg(avg_bid_response_time_seconds) AS avg_avg_bid_response_time_seconds,
         stddev_samp(avg_bid_response_time_seconds) AS stddev_avg_bid_response_time_seconds,
         avg(max_bid_response_time_seconds::DOUBLE) AS avg_max_bid_response_time_seconds,
         stddev_samp(max_bid_response_time_seconds::DOUBLE) AS stddev_max_bid_response_time_seconds,
         avg(bid_back_ratio) AS avg_bid_back_ratio, stddev_samp(bid_back_ratio) AS stddev_bid_back_ratio,
         avg(max_bid_ratio) AS avg_max_bid_ratio, stddev_samp(max_bid_ratio) AS stddev_max_bid_ratio
  FROM user_summary
),
z_scores AS (
  SELECT bidder,
    CASE WHEN stddev_count_bids <> 0 THEN (count_bids - avg_count_bids) / stddev_count_bids END AS z_score_count_bids,
    CASE WHEN stddev_bidomatic_ratio <> 0 THEN (bidomatic_ratio - avg_bidomatic_ratio) / stddev_bidomatic_ratio END AS z_score_bidomatic_ratio,
    CASE WHEN stddev_voucher_bid_ratio <> 0 THEN (voucher_bid_ratio - avg_voucher_bid_ratio) / stddev_voucher_bid_ratio END AS z_score_voucher_bid_ratio,
    CASE WHEN stddev_count_auctions <> 0 THEN (count_auctions - avg_count_auctions) / stddev_count_auctions END AS z_score_count_auctions,
    CASE WHEN stddev_active_days_ratio <> 0 THEN (active_days_ratio - avg_active_days_ratio) / stddev_active_days_ratio END AS z_score_active_days_ratio,
    CASE WHEN stddev_bids_per_active_day <> 0 THEN (bids_per_active_day - avg_bids_per_active_day) / stddev_bids_per_active_day END AS z_score_bids_per_active_day,
    CASE WHEN stddev_avg_bid_response_time_seconds <> 0 THEN (avg_bid_response_time_seconds - avg_avg_bid_response_time_seconds) / stddev_avg_bid_response_time_seconds END AS z_score_avg_bid_response_time_seconds,
    CASE WHEN stddev_max_bid_response_time_seconds <> 0 THEN (max_bid_response_time_seconds - avg_max_bid_response_time_seconds) / stddev_max_bid_response_time_seconds END AS z_score_max_bid_response_time_seconds,
    CASE WHEN stddev_bid_back_ratio <> 0 THEN (bid_back_ratio - avg_bid_back_ratio) / stddev_bid_back_ratio END AS z_score_bid_back_ratio,
    CASE WHEN stddev_max_bid_ratio <> 0 THEN (max_bid_ratio - avg_max_bid_ratio) / stddev_max_bid_ratio END AS z_score_max_bid_ratio
  FROM user_summary CROSS JOIN moments
),
established AS (
  SELECT u.* FROM user_summary u
  WHERE u.duration_active >= 0.75 * (SELECT epoch(max(retrieval_time)) - epoch(min(retrieval_time)) FROM bid_history)
    AND u.count_auctions >= 20
),
