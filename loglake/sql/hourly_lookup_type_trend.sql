-- Events per hour and device family taken from the device master table.
SELECT date_trunc('hour', l.event_time) AS event_hour, coalesce(d.device_type, 'unknown') AS device_type,
       count(*) AS total_events
FROM network_logs l LEFT JOIN device_lookup d ON d.device_name = lower(l.device_name)
WHERE l.event_time >= TIMESTAMP '2026-02-26 00:00:00' AND l.event_time < TIMESTAMP '2026-03-05 00:00:00'
GROUP BY 1, 2
