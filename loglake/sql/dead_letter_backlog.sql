-- Letters without a successful replay, per reason, with their failed attempts.
WITH waiting AS (
  SELECT * FROM dead_letters d
  WHERE NOT EXISTS (SELECT 1 FROM replay_ledger r WHERE r.letter_id = d.letter_id AND r.outcome = 'replayed')
),
failures AS (
  SELECT letter_id, count(*) AS n FROM replay_ledger WHERE outcome = 'failed' GROUP BY 1
)
SELECT w.reason, count(*) AS waiting, min(w.stored_at) AS oldest_stored,
       CAST(coalesce(sum(f.n), 0) AS BIGINT) AS failed_attempts
FROM waiting w LEFT JOIN failures f ON f.letter_id = w.letter_id
GROUP BY 1
