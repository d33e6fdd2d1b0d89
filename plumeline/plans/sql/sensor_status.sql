-- uses: refreshed_cte
, parts AS (
  SELECT sn, max("timestamp") AS last_seen,
         max("timestamp") FILTER (WHERE "timestamp" >= TIMESTAMP '2025-05-31 18:00:00' AND pm25 IS NOT NULL) AS last_pm25,
         max("temp") FILTER (WHERE "timestamp" >= TIMESTAMP '2025-05-31 18:00:00') AS temp_recent,
         CASE WHEN count(*) FILTER (WHERE "timestamp" >= TIMESTAMP '2025-05-31 00:00:00') > 0
              THEN count(pm25) FILTER (WHERE "timestamp" >= TIMESTAMP '2025-05-31 00:00:00') END::BIGINT AS pm_24h
  FROM refreshed GROUP BY sn
)
SELECT sn, last_seen, last_pm25, temp_recent, pm_24h,
       CASE WHEN last_seen < TIMESTAMP '2025-05-31 21:00:00' THEN 'offline'
            WHEN last_pm25 IS NOT NULL THEN 'ok'
            WHEN pm_24h = 0 THEN 'opc_down'
            WHEN temp_recent >= 47.5e0 THEN 'thermal_cutoff'
            ELSE 'no_pm' END AS status
FROM parts ORDER BY sn
