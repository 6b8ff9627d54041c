-- Events per hour and device family under the fw-/sw-/server- prefix rules.
SELECT date_trunc('hour', event_time) AS event_hour,
       CASE WHEN starts_with(lower(device_name), 'fw-') THEN 'firewall'
            WHEN starts_with(lower(device_name), 'sw-') THEN 'switch'
            WHEN starts_with(lower(device_name), 'server-') THEN 'server'
            ELSE 'unknown' END AS device_type,
       count(*) AS total_events
FROM network_logs
WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00'
GROUP BY 1, 2
