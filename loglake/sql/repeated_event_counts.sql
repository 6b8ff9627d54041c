-- Rows per hour that repeat an identical event.
WITH span AS (
  SELECT date_trunc('hour', event_time) AS event_hour, * EXCLUDE (id, device_type, created_at, load_id)
  FROM network_logs WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00'
),
totals AS (SELECT event_hour, count(*) AS n FROM span GROUP BY 1),
distinct_events AS (SELECT event_hour, count(*) AS d FROM (SELECT DISTINCT * FROM span) GROUP BY 1)
SELECT t.event_hour, t.n - d.d AS repeated_rows
FROM totals t JOIN distinct_events d USING (event_hour)
WHERE t.n - d.d > 0
