WITH ev AS (SELECT DISTINCT ON (event_id) * FROM link_events ORDER BY event_id),
toggles AS (
  SELECT *, lag(kind) OVER (PARTITION BY auction_link ORDER BY event_id) AS prev_kind
  FROM ev WHERE kind IN ('seen', 'completed')),
watches AS (
  SELECT t.event_time AS start_time,
         coalesce((SELECT arg_min(e.event_time, e.event_id) FROM ev e WHERE e.auction_link = t.auction_link
                   AND e.kind = 'completed' AND e.event_id > t.event_id),
                  (SELECT arg_max(e.event_time, e.event_id) FROM ev e WHERE e.auction_link = t.auction_link)) AS end_time
  FROM toggles t WHERE kind = 'seen' AND (prev_kind IS NULL OR prev_kind <> 'seen')),
needed AS (SELECT * FROM watches WHERE end_time > start_time),
hours AS (SELECT unnest(generate_series(date_trunc('hour', min(start_time)), max(end_time), INTERVAL 1 HOUR)) AS t FROM needed),
instants AS (SELECT t FROM hours UNION SELECT start_time FROM needed),
counted AS (SELECT i.t, count(*) AS links FROM instants i JOIN needed n ON n.start_time <= i.t AND i.t < n.end_time GROUP BY i.t),
peaks AS (SELECT date_trunc('hour', t) AS hour_start, max(links) AS peak_links FROM counted GROUP BY ALL),
ran AS (SELECT date_trunc('hour', as_of) AS hour_start, count(DISTINCT instance_id) AS instances_running FROM fleet_status GROUP BY ALL)
SELECT hour_start, peak_links, CAST(ceil(peak_links / 15.0) AS BIGINT) AS instances_needed, instances_running
FROM peaks LEFT JOIN ran USING (hour_start)
