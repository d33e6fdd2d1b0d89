-- uses: refreshed_cte
, seen AS (SELECT sn, count(*)::BIGINT AS n_rows, max("timestamp") AS last_seen FROM refreshed GROUP BY sn),
j AS (
  SELECT coalesce(r.sn, s.sn) AS sn, r.sn IS NOT NULL AS in_roster,
         coalesce(r.sn IS NOT NULL AND r.retired_at IS NULL, false) AS active,
         coalesce(s.n_rows, 0)::BIGINT AS n_rows, s.last_seen
  FROM sensor_roster r FULL OUTER JOIN seen s ON r.sn = s.sn
)
SELECT sn, in_roster, active, n_rows, last_seen,
       CASE WHEN NOT in_roster THEN 'unknown_serial'
            WHEN NOT active AND n_rows > 0 THEN 'retired_reporting'
            WHEN active AND n_rows = 0 THEN 'never_reported'
            WHEN NOT active THEN 'retired' ELSE 'ok' END AS finding
FROM j
