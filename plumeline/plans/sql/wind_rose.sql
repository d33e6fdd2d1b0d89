-- uses: wind_refreshed_cte
, w AS (
  SELECT sn, CAST(floor((((wd + 11.25e0) % 360e0) + 360e0) % 360e0 / 22.5e0) AS INTEGER) AS sector,
         CAST(CASE WHEN ws < 0.5 THEN 0 WHEN ws < 2 THEN 1 WHEN ws < 4 THEN 2 WHEN ws < 6 THEN 3
                   WHEN ws < 8 THEN 4 ELSE 5 END AS INTEGER) AS speed_class
  FROM wind WHERE "timestamp" >= TIMESTAMP '2025-05-02 00:00:00' AND ws IS NOT NULL AND wd IS NOT NULL
)
SELECT sn, sector, speed_class, count(*)::BIGINT AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY sn) AS share
FROM w GROUP BY 1, 2, 3
