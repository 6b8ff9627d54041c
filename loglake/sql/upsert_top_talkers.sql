-- Top-talker mart after upserting a recomputation over late rows onto an earlier state.
WITH first_state AS (
  SELECT event_hour, src_ip, event_count, CAST(rank_no AS INTEGER) AS rank_no FROM (
    SELECT *, row_number() OVER (PARTITION BY event_hour ORDER BY event_count DESC, src_ip ASC) AS rank_no
    FROM (SELECT date_trunc('hour', event_time) AS event_hour, src_ip, count(*) AS event_count
          FROM network_logs WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00' AND src_ip IS NOT NULL AND created_at < TIMESTAMPTZ '2026-03-03 00:00:00+00' GROUP BY 1, 2)
  ) WHERE rank_no <= 10
),
updates AS (
  SELECT event_hour, src_ip, event_count, CAST(rank_no AS INTEGER) AS rank_no FROM (
    SELECT *, row_number() OVER (PARTITION BY event_hour ORDER BY event_count DESC, src_ip ASC) AS rank_no
    FROM (SELECT date_trunc('hour', event_time) AS event_hour, src_ip, count(*) AS event_count
          FROM network_logs WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00' AND src_ip IS NOT NULL GROUP BY 1, 2)
  ) WHERE rank_no <= 10
)
SELECT * FROM updates
UNION ALL
SELECT f.* FROM first_state f
WHERE NOT EXISTS (SELECT 1 FROM updates u WHERE u.event_hour = f.event_hour AND u.src_ip = f.src_ip)
