-- Device activity over the run interval as one bucket labelled with its start.
SELECT TIMESTAMP '2026-02-27 00:00:00' AS event_hour, lower(device_name) AS device_name,
       upper(event_type) AS event_type, count(*) AS event_count
FROM network_logs
WHERE event_time >= TIMESTAMP '2026-02-27 00:00:00' AND event_time < TIMESTAMP '2026-03-02 00:00:00' AND device_name IS NOT NULL AND event_type IS NOT NULL
GROUP BY 2, 3
