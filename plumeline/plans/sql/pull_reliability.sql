-- Per sensor and endpoint: attempts, failures, fetches, retries, failed and empty fetches.
WITH tagged AS (
  SELECT *, max(CASE WHEN attempt = 1 THEN pull_id END)
              OVER (PARTITION BY sn, requested_day, endpoint ORDER BY pull_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fid
  FROM pull_attempts
),
fetches AS (
  SELECT fid, sn, endpoint, count(*) AS attempts, bool_or(ok) AS ok,
         arg_max(n_records, pull_id) FILTER (WHERE ok) AS n_records
  FROM tagged GROUP BY fid, sn, requested_day, endpoint
),
a AS (
  SELECT sn, endpoint, count(*)::BIGINT AS attempts, count(*) FILTER (WHERE NOT ok)::BIGINT AS failed_attempts
  FROM pull_attempts GROUP BY 1, 2
),
f AS (
  SELECT sn, endpoint, count(*)::BIGINT AS fetches, count(*) FILTER (WHERE attempts > 1)::BIGINT AS retried,
         count(*) FILTER (WHERE NOT ok)::BIGINT AS failed_fetches, count(*) FILTER (WHERE ok AND n_records = 0)::BIGINT AS empty_fetches
  FROM fetches GROUP BY 1, 2
)
SELECT a.sn, a.endpoint, a.attempts, a.failed_attempts, f.fetches, f.retried, f.failed_fetches,
       f.empty_fetches, f.failed_fetches / f.fetches AS fail_rate
FROM a JOIN f ON a.sn = f.sn AND a.endpoint = f.endpoint
