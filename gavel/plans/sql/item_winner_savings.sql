WITH saved AS (
  SELECT s.item_id, s.item_name,
         s.actual_price - s.win_price - s.count_winner_bids * 0.50 AS winner_saving,
         s.actual_price - s.win_price - s.win_price * 50 AS group_saving
  FROM summary s WHERE s.winner IS NOT NULL AND s.winner <> 'No Winner')
SELECT item_id, item_name, count(*) AS auctions_won,
       avg(winner_saving::DOUBLE) AS avg_winner_saving, avg(group_saving::DOUBLE) AS avg_group_saving,
       sum(winner_saving) AS total_winner_saving,
       count(*) FILTER (WHERE group_saving > 0)::DOUBLE / count(*) AS group_saving_ratio
FROM saved GROUP BY item_id, item_name
