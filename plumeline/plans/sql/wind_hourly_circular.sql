-- uses: wind_refreshed_cte
, g AS (
  SELECT sn, date_trunc('hour', "timestamp") AS hour_utc, count(*)::BIGINT AS n, avg(ws) AS ws_mean,
         avg(sin(radians(wd))) AS s, avg(cos(radians(wd))) AS c
  FROM wind WHERE ws IS NOT NULL AND wd IS NOT NULL GROUP BY 1, 2
)
SELECT sn, hour_utc, n, ws_mean,
       CASE WHEN abs(s) <= 1e-12 AND abs(c) <= 1e-12 THEN NULL
            ELSE ((degrees(atan2(s, c)) % 360e0) + 360e0) % 360e0 END AS wd_mean,
       least(sqrt(s * s + c * c), 1e0) AS resultant
FROM g
