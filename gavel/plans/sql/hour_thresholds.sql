WITH a AS (SELECT CAST(epoch(last_modified) AS BIGINT) AS s FROM lake_objects),
g AS (SELECT s, s - lag(s) OVER (ORDER BY s) AS gap FROM a)
SELECT CAST(hour(timezone('UTC', to_timestamp(s))) AS INTEGER) AS hour, max(gap)::BIGINT AS threshold_seconds
FROM g WHERE gap IS NOT NULL GROUP BY 1
