WITH ev AS (SELECT DISTINCT ON (event_id) * FROM link_events ORDER BY event_id),
toggles AS (
  SELECT event_id, poll_seq, auction_link, kind,
         lag(kind) OVER (PARTITION BY auction_link ORDER BY event_id) AS prev_kind
  FROM ev WHERE kind IN ('seen', 'completed')
),
adm AS (SELECT * FROM toggles WHERE kind = 'seen' AND (prev_kind IS NULL OR prev_kind <> 'seen')),
latest AS (SELECT auction_link, max(event_id) AS admitted_event_id, arg_max(poll_seq, event_id) AS admitted_poll_seq
           FROM adm GROUP BY auction_link)
SELECT l.auction_link, l.admitted_poll_seq, l.admitted_event_id,
       EXISTS (SELECT 1 FROM ev e WHERE e.auction_link = l.auction_link AND e.kind = 'started'
               AND e.event_id > l.admitted_event_id) AS started
FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM ev e WHERE e.auction_link = l.auction_link AND e.kind = 'completed'
                  AND e.event_id > l.admitted_event_id)
