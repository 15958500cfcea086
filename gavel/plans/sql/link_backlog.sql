WITH ev AS (SELECT DISTINCT ON (event_id) * FROM link_events ORDER BY event_id),
toggles AS (
  SELECT event_id, poll_seq, auction_link, kind,
         lag(kind) OVER (PARTITION BY auction_link ORDER BY event_id) AS prev_kind
  FROM ev WHERE kind IN ('seen', 'completed')
),
adm AS (SELECT poll_seq, count(*) AS n FROM toggles
        WHERE kind = 'seen' AND (prev_kind IS NULL OR prev_kind <> 'seen') GROUP BY poll_seq),
polls AS (SELECT poll_seq, count(*) FILTER (WHERE kind = 'started') AS started FROM ev GROUP BY poll_seq),
per_poll AS (SELECT p.poll_seq, coalesce(a.n, 0) AS admitted, p.started FROM polls p LEFT JOIN adm a USING (poll_seq))
SELECT poll_seq, admitted::BIGINT AS admitted,
       (sum(admitted) OVER w - sum(started) OVER w)::BIGINT AS waiting,
       (sum(admitted) OVER w - sum(started) OVER w) > 0 AS has_backlog
FROM per_poll WINDOW w AS (ORDER BY poll_seq RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
