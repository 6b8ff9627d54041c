-- Sending devices missing from the device master table.
SELECT lower(device_name) AS device_name, count(*) AS event_count,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM network_logs
WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00' AND device_name IS NOT NULL
  AND lower(device_name) NOT IN (SELECT device_name FROM device_lookup)
GROUP BY 1
