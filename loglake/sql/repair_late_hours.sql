-- Hours touched by rows stored more than two hours after their hour began.
SELECT date_trunc('hour', event_time) AS event_hour, count(*) AS late_rows, max(created_at) AS latest_arrival
FROM network_logs
WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00' AND timezone('UTC', created_at) > date_trunc('hour', event_time) + INTERVAL 2 HOUR
GROUP BY 1
