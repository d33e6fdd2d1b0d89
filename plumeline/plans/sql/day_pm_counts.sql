-- PM2.5 values per sensor and UTC day.
SELECT sn, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(pm25)::BIGINT AS n_pm25_day
FROM sensor_minutes
GROUP BY 1, 2
