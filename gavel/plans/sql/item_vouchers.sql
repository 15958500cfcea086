SELECT item_id, item_name,
       coalesce(array_to_string(list_sort(list_distinct(list(voucher) FILTER (WHERE voucher IS NOT NULL))), ','), '') AS voucher_agg
FROM summary WHERE winner IS NOT NULL AND winner <> 'No Winner'
GROUP BY item_id, item_name
