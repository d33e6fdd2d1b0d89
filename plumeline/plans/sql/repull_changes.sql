-- uses: parsed_readings_cte
, per_pull AS (
  SELECT sn, "timestamp", pull_id,
         arg_max_null(pm1, pos) AS pm1, arg_max_null(pm25, pos) AS pm25, arg_max_null(pm10, pos) AS pm10,
         arg_max_null(co, pos) AS co, arg_max_null("no", pos) AS "no", arg_max_null(no2, pos) AS no2,
         arg_max_null(o3, pos) AS o3, arg_max_null(rh, pos) AS rh, arg_max_null("temp", pos) AS "temp"
  FROM guarded GROUP BY sn, "timestamp", pull_id
),
steps AS (
  SELECT *,
         row_number() OVER w AS vno, count(*) OVER (PARTITION BY sn, "timestamp") AS n_versions,
         CASE WHEN row_number() OVER w > 1 AND (
              pm1 IS DISTINCT FROM lag(pm1) OVER w OR pm25 IS DISTINCT FROM lag(pm25) OVER w
           OR pm10 IS DISTINCT FROM lag(pm10) OVER w OR co IS DISTINCT FROM lag(co) OVER w
           OR "no" IS DISTINCT FROM lag("no") OVER w OR no2 IS DISTINCT FROM lag(no2) OVER w
           OR o3 IS DISTINCT FROM lag(o3) OVER w OR rh IS DISTINCT FROM lag(rh) OVER w
           OR "temp" IS DISTINCT FROM lag("temp") OVER w) THEN 1 ELSE 0 END AS step_changed
  FROM per_pull WINDOW w AS (PARTITION BY sn, "timestamp" ORDER BY pull_id)
),
keys AS (
  SELECT sn, "timestamp", max(n_versions) AS n_versions, max(step_changed) AS changed,
         bool_or(vno = 1 AND pm25 IS NULL) AND bool_or(vno = n_versions AND pm25 IS NOT NULL) AS filled
  FROM steps GROUP BY 1, 2
)
SELECT sn, CAST("timestamp" AS DATE) AS day, count(*)::BIGINT AS n_keys, count(*) FILTER (WHERE n_versions >= 2)::BIGINT AS multi_pull,
       count(*) FILTER (WHERE changed = 1)::BIGINT AS changed, count(*) FILTER (WHERE filled)::BIGINT AS pm_filled
FROM keys GROUP BY 1, 2
