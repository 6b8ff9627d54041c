-- Events per device family over the run interval as one bucket.
SELECT TIMESTAMP '2026-02-27 00:00:00' AS event_hour,
       CASE WHEN starts_with(lower(device_name), 'fw-') THEN 'firewall'
            WHEN starts_with(lower(device_name), 'sw-') THEN 'switch'
            WHEN starts_with(lower(device_name), 'server-') THEN 'server'
            ELSE 'unknown' END AS device_type,
       count(*) AS total_events
FROM network_logs
WHERE event_time >= TIMESTAMP '2026-02-27 00:00:00' AND event_time < TIMESTAMP '2026-03-02 00:00:00'
GROUP BY 2
