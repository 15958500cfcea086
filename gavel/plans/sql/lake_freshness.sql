WITH p AS (SELECT DISTINCT as_of FROM fleet_status),
n AS (SELECT p.as_of, (SELECT max(o.last_modified) FROM lake_objects o WHERE o.last_modified <= p.as_of) AS newest FROM p),
t AS (SELECT * FROM (VALUES (0, 6939), (1, 3728), (2, 2264), (3, 3975), (4, 2168), (5, 3727), (6, 2995), (7, 4927), (8, 4911), (9, 6049), (10, 4736), (11, 5044), (12, 3167), (13, 2153), (14, 2867), (15, 1494), (16, 1665), (17, 2700), (18, 4419), (19, 3361), (20, 2422), (21, 2576), (22, 2069), (23, 4368)) AS th(hour, threshold)),
j AS (SELECT n.as_of, n.newest, CAST(floor(epoch(n.as_of) - epoch(n.newest)) AS BIGINT) AS age_seconds,
             CAST(coalesce(t.threshold, 86400) AS BIGINT) AS threshold_seconds
      FROM n LEFT JOIN t ON t.hour = hour(timezone('UTC', n.as_of)))
SELECT as_of, newest, age_seconds, threshold_seconds,
       newest IS NULL OR age_seconds >= threshold_seconds AS is_stale
FROM j
