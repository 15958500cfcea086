SELECT item_id, item_name, count(*)::BIGINT AS auctions, count(DISTINCT actual_price)::BIGINT AS distinct_prices,
       min(actual_price) AS min_actual_price, max(actual_price) AS max_actual_price
FROM won GROUP BY item_id, item_name HAVING count(DISTINCT actual_price) >= 2
