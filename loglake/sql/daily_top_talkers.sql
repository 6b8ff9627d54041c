-- Ten busiest sources of each day; ties go to the smaller address.
SELECT event_date, src_ip, event_count, CAST(rank_no AS INTEGER) AS rank_no
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY event_count DESC, src_ip ASC) AS rank_no
  FROM (
    SELECT CAST(event_time AS DATE) AS event_date, src_ip, count(*) AS event_count
    FROM network_logs
    WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00' AND src_ip IS NOT NULL
    GROUP BY 1, 2
  )
)
WHERE rank_no <= 10
