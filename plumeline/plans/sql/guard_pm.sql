-- uses: parsed_readings_cte
SELECT pull_id, pos, pulled_at, sn, "timestamp", geo_lat, geo_lon, pm1, pm25, pm10, co, "no", no2, o3, rh, "temp"
FROM guarded
