-- uses: ingest_window_cte
, grid AS (
  SELECT r.sn, d.day FROM sensor_roster r,
       generate_series(DATE '2025-05-30', DATE '2025-06-01', INTERVAL 1 DAY) AS d(day)
  WHERE r.retired_at IS NULL OR r.retired_at > TIMESTAMPTZ '2025-06-01 00:00:00+00'
),
tagged AS (
  SELECT *, max(CASE WHEN attempt = 1 THEN pull_id END)
              OVER (PARTITION BY sn, requested_day, endpoint ORDER BY pull_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fid
  FROM pull_attempts
),
fetches AS (
  SELECT fid, endpoint, requested_day AS day, bool_or(ok) AS ok FROM tagged GROUP BY fid, sn, requested_day, endpoint
),
c AS (
  SELECT (SELECT count(*) FROM batch)::BIGINT AS rows,
         (SELECT count(*) FROM fetches WHERE endpoint = 'processed' AND NOT ok
            AND day BETWEEN DATE '2025-05-30' AND DATE '2025-06-01')::BIGINT AS failures,
         (SELECT count(*) FROM grid)::BIGINT AS grid_pairs
)
SELECT rows, failures, grid_pairs,
       CASE WHEN rows = 0 AND failures >= 1 THEN 'failed'
            WHEN failures > grid_pairs / 2e0 THEN 'degraded' ELSE 'ok' END AS health
FROM c
