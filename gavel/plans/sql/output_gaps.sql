WITH a AS (SELECT DISTINCT last_modified AS t FROM lake_objects),
g AS (SELECT lag(t) OVER (ORDER BY t) AS gap_start, t AS gap_end FROM a)
SELECT gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds
FROM g WHERE gap_start IS NOT NULL AND epoch(gap_end) - epoch(gap_start) >= 10800
