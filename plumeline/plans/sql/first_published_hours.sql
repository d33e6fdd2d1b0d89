-- uses: parsed_readings_cte
-- Every sensor-hour as of the first run that could publish it, found by trying every run, and as it finally is.
, runs AS (SELECT DISTINCT time_bucket(INTERVAL 20 MINUTE, pulled_at) AS run
           FROM (SELECT pulled_at AT TIME ZONE 'UTC' AS pulled_at FROM reading_pulls)),
arrivals AS (SELECT sn, date_trunc('hour', "timestamp") AS hour_utc, min(pulled_at) AS pulled_at FROM guarded GROUP BY 1, 2),
firsts AS (
  SELECT sn, hour_utc, min(run) AS run FROM arrivals
  JOIN runs ON run >= hour_utc + INTERVAL 1 HOUR AND pulled_at < run + INTERVAL 20 MINUTE GROUP BY 1, 2
),
moments AS (SELECT DISTINCT sn, CAST(hour_utc AS DATE) AS day, run FROM firsts
            UNION SELECT DISTINCT sn, CAST(hour_utc AS DATE), TIMESTAMP '9999-01-01' FROM firsts),
known AS (
  SELECT DISTINCT ON (m.sn, m.run, g."timestamp") m.sn, m.day, m.run, g."timestamp", g.pm25, g."temp"
  FROM moments m JOIN guarded g ON g.sn = m.sn AND CAST(g."timestamp" AS DATE) = m.day AND g.pulled_at < m.run + INTERVAL 20 MINUTE
  ORDER BY m.sn, m.run, g."timestamp", g.pull_id DESC, g.pos DESC
),
hours AS (
  SELECT sn, run, day, date_trunc('hour', "timestamp") AS hour_utc, count(*) AS n_obs, avg(pm25) AS pm25, count(pm25) AS n, max("temp") AS hottest,
         sum(count(pm25)) OVER (PARTITION BY sn, run, day) AS n_day
  FROM known GROUP BY 1, 2, 3, 4
),
labelled AS (
  SELECT *, CASE WHEN n > 0 THEN 'ok' WHEN n_day = 0 THEN 'opc_down' WHEN hottest >= 47.5 THEN 'thermal_cutoff' ELSE 'no_pm' END AS status FROM hours
)
SELECT f.sn, f.hour_utc, f.run AS first_run, a.n_obs AS n_obs_first, z.n_obs AS n_obs_final, a.pm25 AS pm25_first, z.pm25 AS pm25_final,
       a.status AS status_first, z.status AS status_final
FROM firsts f JOIN labelled a ON a.sn = f.sn AND a.hour_utc = f.hour_utc AND a.run = f.run
JOIN labelled z ON z.sn = f.sn AND z.hour_utc = f.hour_utc AND z.run = TIMESTAMP '9999-01-01'
