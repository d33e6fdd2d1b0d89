-- uses: parsed_wind_cte
, wlatest AS (
  SELECT sn, "timestamp", arg_max_null(ws, pull_id::HUGEINT * 2147483648 + pos) AS ws,
         arg_max_null(wd, pull_id::HUGEINT * 2147483648 + pos) AS wd
  FROM wguarded WHERE requested_day BETWEEN DATE '2025-05-30' AND DATE '2025-06-01'
  GROUP BY sn, "timestamp"
),
wstored AS (
  SELECT sn, "timestamp" AT TIME ZONE 'UTC' AS "timestamp", ws, wd, ingested_at AT TIME ZONE 'UTC' AS ingested_at
  FROM wind_minutes
)
SELECT coalesce(s.sn, l.sn) AS sn, coalesce(s."timestamp", l."timestamp") AS "timestamp",
       CASE WHEN l.sn IS NOT NULL THEN l.ws ELSE s.ws END AS ws,
       CASE WHEN l.sn IS NOT NULL THEN l.wd ELSE s.wd END AS wd,
       CASE WHEN l.sn IS NOT NULL THEN TIMESTAMP '2025-06-01 00:00:00' ELSE s.ingested_at END AS ingested_at
FROM wstored s FULL OUTER JOIN wlatest l ON s.sn = l.sn AND s."timestamp" = l."timestamp"
