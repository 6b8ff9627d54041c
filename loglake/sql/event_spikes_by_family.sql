-- Hours where a device family reaches at least 10 events and 3 times its mean over the previous 6 hours.
WITH rows_in AS (
  SELECT date_trunc('hour', event_time) AS event_hour, CASE WHEN starts_with(lower(device_name), 'fw-') THEN 'firewall' WHEN starts_with(lower(device_name), 'sw-') THEN 'switch' WHEN starts_with(lower(device_name), 'server-') THEN 'server' ELSE 'unknown' END AS device_type
  FROM network_logs WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00' 
),
hours AS (
  SELECT h AS event_hour, row_number() OVER (ORDER BY h) AS hour_no
  FROM generate_series(TIMESTAMP '2026-02-26 00:00:00', TIMESTAMP '2026-03-04 23:00:00', INTERVAL 1 HOUR) AS t(h)
),
keys AS (SELECT DISTINCT device_type FROM rows_in),
counts AS (SELECT event_hour, device_type, count(*) AS n FROM rows_in GROUP BY 1, 2),
grid AS (
  SELECT hours.event_hour, hours.hour_no, keys.device_type, coalesce(counts.n, 0) AS event_count
  FROM hours CROSS JOIN keys
  LEFT JOIN counts ON counts.event_hour = hours.event_hour AND counts.device_type = keys.device_type
),
scored AS (
  SELECT *, avg(event_count) OVER (PARTITION BY device_type ORDER BY event_hour
                                   ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS baseline
  FROM grid
)
SELECT event_hour, device_type, CAST(event_count AS BIGINT) AS event_count, baseline
FROM scored
WHERE hour_no >= 7 AND event_count >= 10 AND event_count >= 3 * baseline
