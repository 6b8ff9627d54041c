-- Count and share of each event type within each day.
SELECT event_date, event_type, event_count,
       event_count / sum(event_count) OVER (PARTITION BY event_date) AS share
FROM (SELECT CAST(event_time AS DATE) AS event_date, upper(event_type) AS event_type, count(*) AS event_count
      FROM network_logs WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00' AND event_type IS NOT NULL GROUP BY 1, 2)
