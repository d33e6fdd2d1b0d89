-- Completeness per sensor-day: rows, PM values, hours reporting, complete and ok hours.
WITH base AS (
  SELECT sn, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour_utc,
         count(*) AS n_obs, count(pm25) AS n_pm25
  FROM sensor_minutes GROUP BY 1, 2
)
SELECT sn, CAST(hour_utc AS DATE) AS day, sum(n_obs)::BIGINT AS n_rows, sum(n_pm25)::BIGINT AS n_pm25,
       sum(n_pm25) / sum(n_obs) AS pm_share, count(*)::BIGINT AS n_hours,
       count(*) FILTER (WHERE n_obs >= 45)::BIGINT AS complete_hours, count(*) FILTER (WHERE n_pm25 > 0)::BIGINT AS ok_hours
FROM base GROUP BY 1, 2
