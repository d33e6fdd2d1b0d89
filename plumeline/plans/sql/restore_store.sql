-- The store plus archived rows of readable days whose key the store lacks; restored rows stamped as_of.
SELECT sn, "timestamp" AT TIME ZONE 'UTC' AS "timestamp", geo_lat, geo_lon, pm1, pm25, pm10, co, "no", no2, o3, rh,
       "temp", ingested_at AT TIME ZONE 'UTC' AS ingested_at
FROM sensor_minutes
UNION ALL
SELECT a.sn, a."timestamp" AT TIME ZONE 'UTC', a.geo_lat, a.geo_lon, a.pm1, a.pm25, a.pm10, a.co, a."no", a.no2, a.o3,
       a.rh, a."temp", TIMESTAMP '2025-06-01 00:00:00'
FROM archived_minutes a
JOIN archive_files f ON f.archive_day = CAST(a."timestamp" AT TIME ZONE 'UTC' AS DATE) AND f.readable
WHERE NOT EXISTS (SELECT 1 FROM sensor_minutes s WHERE s.sn = a.sn AND s."timestamp" = a."timestamp")
