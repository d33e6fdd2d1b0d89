-- uses: refreshed_cte
, wl AS (
  SELECT sn, "timestamp", arg_max_null(ws, pull_id::HUGEINT * 2147483648 + pos) AS ws,
         arg_max_null(wd, pull_id::HUGEINT * 2147483648 + pos) AS wd
  FROM (
    SELECT DISTINCT ON (pull_id, pos) pull_id, pos, requested_sn,
           coalesce(json(record)->>'sn', requested_sn) AS sn,
           CASE WHEN regexp_matches(json(record)->>'timestamp', '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(substr(json(record)->>'timestamp', 1, 19), '%Y-%m-%dT%H:%M:%S') END AS "timestamp",
           CASE WHEN regexp_matches(trim(json_extract_string(json(record), '$."met.ws"')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                 AND TRY_CAST(trim(json_extract_string(json(record), '$."met.ws"')) AS DOUBLE) BETWEEN 0 AND 50
                THEN TRY_CAST(trim(json_extract_string(json(record), '$."met.ws"')) AS DOUBLE) END AS ws,
           CASE WHEN regexp_matches(trim(json_extract_string(json(record), '$."met.wd"')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                 AND TRY_CAST(trim(json_extract_string(json(record), '$."met.wd"')) AS DOUBLE) BETWEEN 0 AND 360
                THEN TRY_CAST(trim(json_extract_string(json(record), '$."met.wd"')) AS DOUBLE) END AS wd
    FROM wind_pulls
  ) WHERE "timestamp" IS NOT NULL GROUP BY sn, "timestamp"
),
ws AS (
  SELECT coalesce(s.sn, l.sn) AS sn, coalesce(s."timestamp" AT TIME ZONE 'UTC', l."timestamp") AS "timestamp",
         CASE WHEN l.sn IS NOT NULL THEN l.ws ELSE s.ws END AS ws,
         CASE WHEN l.sn IS NOT NULL THEN l.wd ELSE s.wd END AS wd
  FROM wind_minutes s FULL OUTER JOIN wl l ON s.sn = l.sn AND s."timestamp" AT TIME ZONE 'UTC' = l."timestamp"
)
SELECT r.sn, CAST(floor((((w.wd + 11.25e0) % 360e0) + 360e0) % 360e0 / 22.5e0) AS INTEGER) AS sector,
       count(*)::BIGINT AS n, avg(r.pm25) AS pm25_mean, max(r.pm25) AS pm25_max, avg(w.ws) AS ws_mean
FROM refreshed r JOIN ws w ON r.sn = w.sn AND r."timestamp" = w."timestamp"
WHERE r.pm25 IS NOT NULL AND w.ws IS NOT NULL AND w.wd IS NOT NULL
GROUP BY 1, 2
