-- Active sensor-days of May 2025 with no successful processed fetch.
WITH tagged AS (
  SELECT *, max(CASE WHEN attempt = 1 THEN pull_id END)
              OVER (PARTITION BY sn, requested_day, endpoint ORDER BY pull_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fid
  FROM pull_attempts WHERE endpoint = 'processed'
),
fetches AS (
  SELECT fid, sn, requested_day AS day, bool_or(ok) AS ok, arg_max_null(error, pull_id) FILTER (WHERE NOT ok) AS last_error
  FROM tagged GROUP BY fid, sn, requested_day
),
grid AS (
  SELECT r.sn, CAST(d.day AS DATE) AS day FROM sensor_roster r,
       generate_series(DATE '2025-05-01', DATE '2025-05-31', INTERVAL 1 DAY) AS d(day)
  WHERE r.retired_at IS NULL
)
SELECT g.sn, g.day, count(f.fid) FILTER (WHERE NOT f.ok)::BIGINT AS n_failed,
       arg_max_null(f.last_error, f.fid) FILTER (WHERE NOT f.ok) AS last_error
FROM grid g LEFT JOIN fetches f ON f.sn = g.sn AND f.day = g.day
GROUP BY g.sn, g.day
HAVING NOT coalesce(bool_or(f.ok), false)
