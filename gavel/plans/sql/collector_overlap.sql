SELECT auction_link, count(DISTINCT collector_id)::BIGINT AS watches,
       list_sort(list_distinct(list(collector_id))) AS collectors,
       min(retrieval_time) AS first_poll_time
FROM auction_snapshots GROUP BY auction_link HAVING count(DISTINCT collector_id) >= 2
