-- Threat candidates over the run interval as one bucket, at least ten each.
SELECT TIMESTAMP '2026-02-27 00:00:00' AS event_hour, src_ip, upper(event_type) AS event_type,
       count(*) AS occurrence_count
FROM network_logs
WHERE event_time >= TIMESTAMP '2026-02-27 00:00:00' AND event_time < TIMESTAMP '2026-03-02 00:00:00' AND src_ip IS NOT NULL AND upper(event_type) IN ('DROP', 'PORT_SCAN', 'DDOS_DETECTED', 'LOGIN_FAIL')
GROUP BY 2, 3
HAVING count(*) >= 10
