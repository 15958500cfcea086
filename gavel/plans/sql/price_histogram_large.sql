SELECT bucket, count(*)::BIGINT AS auction_count, min(actual_price) AS min_actual_price, max(actual_price) AS max_actual_price
FROM (SELECT actual_price,
             CAST(CASE WHEN actual_price < 100 THEN 0 WHEN actual_price >= 500 THEN 21
                       ELSE floor((actual_price - 100) / ((500 - 100) / 20.0)) + 1 END AS INTEGER) AS bucket
      FROM won WHERE actual_price IS NOT NULL)
GROUP BY bucket ORDER BY bucket
