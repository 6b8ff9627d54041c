-- Events per hour, lower-cased device and upper-cased event type over the week.
SELECT date_trunc('hour', event_time) AS event_hour, lower(device_name) AS device_name,
       upper(event_type) AS event_type, count(*) AS event_count
FROM network_logs
WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00' AND device_name IS NOT NULL AND event_type IS NOT NULL
GROUP BY 1, 2, 3
