-- Device mart after recomputing every hour of the valid backfill requests.
WITH valid AS (
  SELECT interval_start, interval_end FROM backfill_requests
  WHERE interval_start < interval_end
    AND date_trunc('hour', interval_start) = interval_start
    AND date_trunc('hour', interval_end) = interval_end
),
requested AS (
  SELECT DISTINCT h AS event_hour
  FROM valid, generate_series(interval_start, interval_end - INTERVAL 1 HOUR, INTERVAL 1 HOUR) AS t(h)
),
fresh AS (
  SELECT date_trunc('hour', event_time) AS event_hour, lower(device_name) AS device_name,
         upper(event_type) AS event_type, count(*) AS event_count
  FROM network_logs
  WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00' AND device_name IS NOT NULL AND event_type IS NOT NULL
    AND date_trunc('hour', event_time) IN (SELECT event_hour FROM requested)
  GROUP BY 1, 2, 3
)
SELECT event_hour, device_name, event_type, event_count FROM published_device_stats
WHERE event_hour NOT IN (SELECT event_hour FROM requested)
UNION ALL
SELECT * FROM fresh
