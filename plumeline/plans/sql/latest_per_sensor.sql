-- uses: refreshed_cte
SELECT sn, strftime("timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp", geo_lat, geo_lon, pm1, pm25, pm10, o3, co,
       no2, rh, "temp"
FROM refreshed
WHERE "timestamp" >= TIMESTAMP '2025-05-31 12:00:00'
QUALIFY row_number() OVER (PARTITION BY sn ORDER BY "timestamp" DESC) = 1
ORDER BY sn
