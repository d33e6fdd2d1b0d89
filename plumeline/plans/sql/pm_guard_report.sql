-- uses: parsed_readings_cte
SELECT sn, CAST("timestamp" AS DATE) AS day, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE pm1 < 0)::BIGINT AS pm1_below_zero, count(*) FILTER (WHERE pm1 > 1000)::BIGINT AS pm1_above_max,
       count(*) FILTER (WHERE pm25 < 0)::BIGINT AS pm25_below_zero, count(*) FILTER (WHERE pm25 > 1000)::BIGINT AS pm25_above_max,
       count(*) FILTER (WHERE pm10 < 0)::BIGINT AS pm10_below_zero, count(*) FILTER (WHERE pm10 > 1000)::BIGINT AS pm10_above_max
FROM parsed GROUP BY 1, 2
