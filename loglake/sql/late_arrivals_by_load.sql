-- Rows and late rows per load.
SELECT load_id, count(*) AS row_count,
       count(*) FILTER (WHERE timezone('UTC', created_at) > date_trunc('hour', event_time) + INTERVAL 2 HOUR) AS late_rows,
       min(event_time) AS min_event_time, max(event_time) AS max_event_time
FROM network_logs
GROUP BY 1
