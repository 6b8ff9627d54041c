-- Rows per date in the 30-day hot tier and in the full archive.
SELECT 'hot' AS tier, CAST(event_time AS DATE) AS event_date, count(*) AS row_count
FROM network_logs
WHERE event_time >= TIMESTAMP '2026-02-03 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00'
GROUP BY 2
UNION ALL
SELECT 'archive', CAST(event_time AS DATE), count(*) FROM network_logs GROUP BY 2
