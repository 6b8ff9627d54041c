-- Sources with at least ten firewall DROP events in one hour.
SELECT date_trunc('hour', event_time) AS event_hour, src_ip, count(*) AS drop_count
FROM network_logs
WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00' AND src_ip IS NOT NULL
  AND starts_with(lower(device_name), 'fw-') AND upper(event_type) = 'DROP'
GROUP BY 1, 2
HAVING count(*) >= 10
