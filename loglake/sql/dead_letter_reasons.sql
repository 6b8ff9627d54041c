-- Stored dead letters per batch, format and reason.
SELECT batch_id, payload_format, reason, count(*) AS letters, count(DISTINCT payload) AS distinct_payloads,
       min(stored_at) AS first_stored, max(stored_at) AS last_stored
FROM dead_letters
GROUP BY 1, 2, 3
