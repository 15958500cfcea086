WITH f AS (SELECT date_trunc('hour', timezone('UTC', as_of)) AS h, instance_id FROM fleet_status),
hours AS (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS hour_start FROM f),
ph AS (SELECT h, list_sort(list_distinct(list(instance_id))) AS inst FROM f GROUP BY h)
SELECT hours.hour_start, ph.h IS NOT NULL AS polled, coalesce(len(ph.inst), 0)::BIGINT AS running,
       coalesce(ph.inst, []::VARCHAR[]) AS instances
FROM hours LEFT JOIN ph ON ph.h = hours.hour_start
