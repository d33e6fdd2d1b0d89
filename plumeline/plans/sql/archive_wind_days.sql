-- The archive action for every stored wind day, with no wind archive yet.
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS n_store,
       max("timestamp" AT TIME ZONE 'UTC') AS last_ts,
       CASE WHEN CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) >= DATE '2025-06-01' THEN 'skip_open'
            WHEN hour(max("timestamp" AT TIME ZONE 'UTC')) < 23 THEN 'skip_incomplete'
            ELSE 'write' END AS action
FROM wind_minutes GROUP BY 1 ORDER BY 1
