-- Events per hour and source address.
SELECT date_trunc('hour', event_time) AS event_hour, src_ip, count(*) AS event_count
FROM network_logs
WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00' AND src_ip IS NOT NULL
GROUP BY 1, 2
