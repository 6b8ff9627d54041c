-- Sources touching at least 50 distinct destination ports in one hour.
SELECT date_trunc('hour', event_time) AS event_hour, src_ip, count(DISTINCT dst_port) AS distinct_ports,
       count(DISTINCT dst_ip) AS distinct_targets, count(*) AS events
FROM network_logs
WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00' AND src_ip IS NOT NULL AND dst_port IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT dst_port) >= 50
