WITH staged AS (
    SELECT date_trunc('hour', event_time) AS event_hour, lower(device_name) AS device_name,
           upper(event_type) AS event_type, count(*) AS event_count
    FROM network_logs
    WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00'
      AND device_name IS NOT NULL AND event_type IS NOT NULL
      AND created_at < TIMESTAMPTZ '2026-03-03 00:00:00+00'
    GROUP BY 1, 2, 3
), stored AS (
    SELECT date_trunc('hour', event_time) AS event_hour, count(*) AS n FROM network_logs
    WHERE device_name IS NOT NULL AND event_type IS NOT NULL GROUP BY 1
), passing AS (
    SELECT event_hour FROM staged GROUP BY event_hour
    HAVING sum(event_count) = (SELECT n FROM stored WHERE stored.event_hour = staged.event_hour)
)
SELECT *, 'staged' AS origin FROM staged WHERE event_hour IN (SELECT event_hour FROM passing)
UNION ALL
SELECT event_hour, device_name, event_type, event_count, 'kept' FROM published_device_stats
WHERE event_hour NOT IN (SELECT event_hour FROM passing)
