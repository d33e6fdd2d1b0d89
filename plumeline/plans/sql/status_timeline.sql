-- uses: refreshed_cte
-- The status rule at every hour end t, by brute force over the readings at or before t.
, ts AS (
  SELECT t FROM generate_series(TIMESTAMP '2025-05-01 01:00:00', TIMESTAMP '2025-06-01 00:00:00', INTERVAL 1 HOUR) g(t)
),
sensors AS (SELECT sn, min("timestamp") AS first_ts FROM refreshed GROUP BY sn),
grid AS (SELECT s.sn, ts.t FROM sensors s JOIN ts ON ts.t >= s.first_ts),
seen AS (
  SELECT g.sn, g.t, max(r."timestamp") AS last_seen
  FROM grid g JOIN refreshed r ON r.sn = g.sn AND r."timestamp" <= g.t GROUP BY 1, 2
),
win AS (
  SELECT g.sn, g.t,
         count(*) AS rows24,
         count(r.pm25) AS pm24,
         count(r.pm25) FILTER (WHERE r."timestamp" >= g.t - INTERVAL 6 HOUR) AS pm6,
         max(r."temp") FILTER (WHERE r."timestamp" >= g.t - INTERVAL 6 HOUR) AS tmax6
  FROM grid g JOIN refreshed r ON r.sn = g.sn AND r."timestamp" <= g.t AND r."timestamp" >= g.t - INTERVAL 24 HOUR
  GROUP BY 1, 2
)
SELECT s.sn, s.t, s.last_seen, w.pm24::BIGINT AS pm_24h,
       CASE WHEN s.last_seen < s.t - INTERVAL 3 HOUR THEN 'offline'
            WHEN w.pm6 > 0 THEN 'ok'
            WHEN w.pm24 = 0 THEN 'opc_down'
            WHEN w.tmax6 >= 47.5e0 THEN 'thermal_cutoff'
            ELSE 'no_pm' END AS status
FROM seen s LEFT JOIN win w ON w.sn = s.sn AND w.t = s.t
