WITH threats AS (
    SELECT src_ip, event_time, upper(event_type) AS event_type, lower(device_name) AS device_name,
           lag(event_time) OVER (PARTITION BY src_ip ORDER BY event_time) AS before
    FROM network_logs
    WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00'
      AND upper(event_type) IN ('DROP', 'PORT_SCAN', 'DDOS_DETECTED', 'LOGIN_FAIL') AND src_ip <> ''
), numbered AS (
    SELECT *, sum(CASE WHEN before IS NULL OR event_time - before >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY src_ip ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS episode
    FROM threats
)
SELECT src_ip, min(event_time) AS episode_start, max(event_time) AS episode_end, count(*) AS threat_events,
       count(DISTINCT event_type) AS event_types, count(DISTINCT device_name) AS devices
FROM numbered GROUP BY src_ip, episode
