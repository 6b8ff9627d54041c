-- Events in every hour of the week, empty hours included.
WITH counts AS (
  SELECT date_trunc('hour', event_time) AS event_hour, count(*) AS n
  FROM network_logs WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00' GROUP BY 1
)
SELECT t.event_hour, coalesce(c.n, 0) AS total_events, coalesce(c.n, 0) = 0 AS is_idle
FROM generate_series(TIMESTAMP '2026-02-26 00:00:00', TIMESTAMP '2026-03-04 23:00:00', INTERVAL 1 HOUR) AS t(event_hour)
LEFT JOIN counts c ON c.event_hour = t.event_hour
