-- Published device mart with [2026-03-01, 2026-03-03) replaced by fresh counts.
SELECT event_hour, device_name, event_type, event_count FROM published_device_stats
WHERE NOT (event_hour >= TIMESTAMP '2026-03-01 00:00:00' AND event_hour < TIMESTAMP '2026-03-03 00:00:00')
UNION ALL
SELECT date_trunc('hour', event_time) AS event_hour, lower(device_name) AS device_name,
       upper(event_type) AS event_type, count(*) AS event_count
FROM network_logs
WHERE event_time >= TIMESTAMP '2026-03-01 00:00:00' AND event_time < TIMESTAMP '2026-03-03 00:00:00'
  AND device_name IS NOT NULL AND event_type IS NOT NULL
GROUP BY 1, 2, 3
