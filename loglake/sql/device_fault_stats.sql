-- Daily fault (port down, process stop) and total events per device.
SELECT CAST(event_time AS DATE) AS event_date, lower(device_name) AS device_name,
       count(*) FILTER (WHERE upper(event_type) IN ('PORT_DOWN', 'PROCESS_STOP')) AS fault_events,
       count(*) AS total_events
FROM network_logs
WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00' AND device_name IS NOT NULL
GROUP BY 1, 2
