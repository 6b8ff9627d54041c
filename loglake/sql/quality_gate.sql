-- Five checks of the published device mart against the raw table.
WITH p AS (SELECT * FROM published_device_stats),
raw_hours AS (
  SELECT date_trunc('hour', event_time) AS event_hour, count(*) AS n FROM network_logs
  WHERE device_name IS NOT NULL AND event_type IS NOT NULL GROUP BY 1
),
mart_hours AS (SELECT event_hour, sum(event_count) AS s FROM p WHERE event_hour IS NOT NULL GROUP BY 1)
SELECT 'published_device_stats' AS table_name, 'null_key' AS check_name,
       count(*) FILTER (WHERE event_hour IS NULL OR device_name IS NULL OR event_type IS NULL) AS violations FROM p
UNION ALL
SELECT 'published_device_stats', 'bad_count', count(*) FILTER (WHERE event_count IS NULL OR event_count < 1) FROM p
UNION ALL
SELECT 'published_device_stats', 'duplicate_key',
       (SELECT count(*) FROM p) - (SELECT count(*) FROM (SELECT DISTINCT event_hour, device_name, event_type FROM p))
UNION ALL
SELECT 'published_device_stats', 'not_on_hour',
       count(*) FILTER (WHERE minute(event_hour) <> 0 OR second(event_hour) <> 0) FROM p
UNION ALL
SELECT 'published_device_stats', 'count_mismatch', count(*)
FROM mart_hours m LEFT JOIN raw_hours r ON r.event_hour = m.event_hour
WHERE m.s IS DISTINCT FROM coalesce(r.n, 0)
