-- The archive action for every stored day (as_of 2025-06-01, rewrite_today false).
WITH inv AS (
  SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS n_store,
         max("timestamp" AT TIME ZONE 'UTC') AS last_ts
  FROM sensor_minutes GROUP BY 1
),
arch AS (
  SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS n FROM archived_minutes GROUP BY 1
),
files AS (
  SELECT f.archive_day AS day, f.readable, CASE WHEN f.readable THEN coalesce(a.n, 0) END::BIGINT AS n_archive
  FROM archive_files f LEFT JOIN arch a ON a.day = f.archive_day
)
SELECT i.day, i.n_store, i.last_ts, f.n_archive,
       CASE WHEN i.day >= DATE '2025-06-01' THEN 'skip_open'
            WHEN hour(i.last_ts) < 23 THEN 'skip_incomplete'
            WHEN f.readable AND f.n_archive >= i.n_store THEN 'skip_current'
            WHEN f.day IS NOT NULL THEN 'replace'
            ELSE 'write' END AS action
FROM inv i LEFT JOIN files f ON f.day = i.day ORDER BY i.day
