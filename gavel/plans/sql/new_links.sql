WITH ev AS (SELECT DISTINCT ON (event_id) * FROM link_events ORDER BY event_id),
toggles AS (
  SELECT event_id, poll_seq, auction_link, kind,
         lag(kind) OVER (PARTITION BY auction_link ORDER BY event_id) AS prev_kind
  FROM ev WHERE kind IN ('seen', 'completed')
)
SELECT event_id, poll_seq, auction_link FROM toggles
WHERE kind = 'seen' AND (prev_kind IS NULL OR prev_kind <> 'seen')
