-- Each fetch (an attempt 1 and the attempts after it) with its outcome.
WITH tagged AS (
  SELECT *, max(CASE WHEN attempt = 1 THEN pull_id END)
              OVER (PARTITION BY sn, requested_day, endpoint ORDER BY pull_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_pull_id
  FROM pull_attempts
)
SELECT first_pull_id, sn, requested_day AS day, endpoint, count(*)::INTEGER AS attempts,
       bool_or(ok) AS ok,
       arg_max(n_records, pull_id) FILTER (WHERE ok) AS n_records,
       arg_max(error, pull_id) FILTER (WHERE NOT ok) AS last_error
FROM tagged GROUP BY first_pull_id, sn, requested_day, endpoint
