-- Rows and last reading per UTC day across the fleet.
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS n_rows,
       max("timestamp" AT TIME ZONE 'UTC') AS last_ts,
       CAST(hour(max("timestamp" AT TIME ZONE 'UTC')) AS INTEGER) AS last_hour
FROM sensor_minutes GROUP BY 1 ORDER BY 1
