-- uses: refreshed_cte
SELECT sn, "timestamp", geo_lat, geo_lon, co, "no", no2, o3, pm1, pm10, pm25, rh, "temp"
FROM refreshed WHERE "timestamp" >= TIMESTAMP '2025-05-24 00:00:00' ORDER BY sn, "timestamp"
