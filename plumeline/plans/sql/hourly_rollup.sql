-- Sensor-hours of the stored minutes: counts, NULL-skipping means, hottest minute,
-- and each coordinate at the earliest minute of the hour where it is known.
SELECT sn,
       date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour_utc,
       count(*)::BIGINT AS n_obs,
       count(pm25)::BIGINT AS n_pm25,
       avg(pm25) AS pm25, avg(pm10) AS pm10, avg(pm1) AS pm1, avg(o3) AS o3,
       avg(co) AS co, avg(no2) AS no2, avg(rh) AS rh, avg("temp") AS "temp",
       max("temp") AS temp_max,
       arg_min(geo_lat, "timestamp") FILTER (WHERE geo_lat IS NOT NULL) AS geo_lat,
       arg_min(geo_lon, "timestamp") FILTER (WHERE geo_lon IS NOT NULL) AS geo_lon
FROM sensor_minutes
GROUP BY 1, 2
