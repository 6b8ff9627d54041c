-- Hourly events and distinct sources per source /24 range; invalid addresses form the NULL group.
WITH parts AS (
  SELECT date_trunc('hour', event_time) AS event_hour, src_ip,
         regexp_extract(src_ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', ['a', 'b', 'c', 'd']) AS p
  FROM network_logs WHERE event_time >= TIMESTAMP '2026-02-26 00:00:00' AND event_time < TIMESTAMP '2026-03-05 00:00:00'
),
nets AS (
  SELECT event_hour, src_ip,
         CASE WHEN p.a <> '' AND TRY_CAST(p.a AS INT) <= 255 AND TRY_CAST(p.b AS INT) <= 255
                   AND TRY_CAST(p.c AS INT) <= 255 AND TRY_CAST(p.d AS INT) <= 255
              THEN CAST(TRY_CAST(p.a AS INT) AS VARCHAR) || '.' || CAST(TRY_CAST(p.b AS INT) AS VARCHAR) || '.'
                   || CAST(TRY_CAST(p.c AS INT) AS VARCHAR) || '.0/24' END AS subnet
  FROM parts
)
SELECT event_hour, subnet, count(*) AS events, count(DISTINCT src_ip) AS distinct_sources
FROM nets GROUP BY 1, 2
