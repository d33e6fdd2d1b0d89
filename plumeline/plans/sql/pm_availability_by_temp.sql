-- Share of minutes with a PM2.5 value per whole degree of enclosure temperature.
SELECT floor("temp")::BIGINT AS temp_bin, count(*)::BIGINT AS n_rows, count(pm25)::BIGINT AS n_pm25,
       count(pm25) / count(*) AS availability
FROM sensor_minutes WHERE "temp" IS NOT NULL
GROUP BY 1 ORDER BY 1
