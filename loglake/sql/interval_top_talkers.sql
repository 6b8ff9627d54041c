-- One top-ten ranking of sources over the run interval.
SELECT TIMESTAMP '2026-02-27 00:00:00' AS event_hour, src_ip, event_count, CAST(rank_no AS INTEGER) AS rank_no
FROM (
  SELECT *, row_number() OVER (ORDER BY event_count DESC, src_ip ASC) AS rank_no
  FROM (SELECT src_ip, count(*) AS event_count FROM network_logs
        WHERE event_time >= TIMESTAMP '2026-02-27 00:00:00' AND event_time < TIMESTAMP '2026-03-02 00:00:00' AND src_ip IS NOT NULL GROUP BY 1)
)
WHERE rank_no <= 10
