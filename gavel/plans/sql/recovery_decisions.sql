WITH p AS (SELECT as_of, count(DISTINCT instance_id)::BIGINT AS running FROM fleet_status GROUP BY as_of),
n AS (SELECT p.as_of, p.running, (SELECT max(o.last_modified) FROM lake_objects o WHERE o.last_modified <= p.as_of) AS newest FROM p),
t AS (SELECT * FROM (VALUES (0, 6939), (1, 3728), (2, 2264), (3, 3975), (4, 2168), (5, 3727), (6, 2995), (7, 4927), (8, 4911), (9, 6049), (10, 4736), (11, 5044), (12, 3167), (13, 2153), (14, 2867), (15, 1494), (16, 1665), (17, 2700), (18, 4419), (19, 3361), (20, 2422), (21, 2576), (22, 2069), (23, 4368)) AS th(hour, threshold)),
j AS (SELECT n.as_of, n.running,
             n.newest IS NULL OR floor(epoch(n.as_of) - epoch(n.newest)) >= coalesce(t.threshold, 86400) AS is_stale
      FROM n LEFT JOIN t ON t.hour = hour(timezone('UTC', n.as_of)))
SELECT as_of, running, is_stale,
       CASE WHEN NOT is_stale THEN 'none' WHEN running <= 3 THEN 'launch' ELSE 'at_capacity' END AS action
FROM j
