-- Hourly top ten over rows stored at most ten minutes after their hour closed.
SELECT event_hour, src_ip, event_count, CAST(rank_no AS INTEGER) AS rank_no
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_hour ORDER BY event_count DESC, src_ip ASC) AS rank_no
  FROM (SELECT date_trunc('hour', event_time) AS event_hour, src_ip, count(*) AS event_count
        FROM network_logs WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00' AND timezone('UTC', created_at) <= date_trunc('hour', event_time) + INTERVAL 70 MINUTE AND src_ip IS NOT NULL GROUP BY 1, 2)
)
WHERE rank_no <= 10
