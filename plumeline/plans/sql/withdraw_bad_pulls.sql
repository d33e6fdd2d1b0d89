-- uses: refreshed_cte
-- Minutes that records pulled on the faulty day named, by what is left of them without these records.
, faulty AS (SELECT DISTINCT sn, "timestamp" FROM guarded WHERE CAST(pulled_at AS DATE) = DATE '2025-05-29'),
others AS (SELECT * FROM guarded WHERE CAST(pulled_at AS DATE) <> DATE '2025-05-29'),
newest AS (SELECT DISTINCT ON (sn, "timestamp") * FROM others ORDER BY sn, "timestamp", pull_id DESC, pos DESC),
oldest AS (SELECT DISTINCT ON (sn, "timestamp") * FROM others ORDER BY sn, "timestamp", pull_id, pos),
compared AS (
  SELECT f.sn, CAST(f."timestamp" AS DATE) AS day, n.sn IS NULL AND s.sn IS NULL AS removed,
         row(b.pm1, b.pm25, b.pm10, b.co, b."no", b.no2, b.o3, b.rh, b."temp", b.geo_lat, b.geo_lon) AS old,
         CASE WHEN n.sn IS NOT NULL AND s.sn IS NOT NULL THEN row(n.pm1, n.pm25, n.pm10, n.co, n."no", n.no2, n.o3, n.rh, n."temp", s.geo_lat, s.geo_lon)
              WHEN n.sn IS NOT NULL THEN row(n.pm1, n.pm25, n.pm10, n.co, n."no", n.no2, n.o3, n.rh, n."temp", o.geo_lat, o.geo_lon)
              ELSE row(s.pm1, s.pm25, s.pm10, s.co, s."no", s.no2, s.o3, s.rh, s."temp", s.geo_lat, s.geo_lon) END AS new
  FROM faulty f JOIN refreshed b USING (sn, "timestamp") LEFT JOIN stored s USING (sn, "timestamp")
  LEFT JOIN newest n USING (sn, "timestamp") LEFT JOIN oldest o USING (sn, "timestamp")
)
SELECT sn, day, count(*) AS n_keys, count(*) FILTER (WHERE removed) AS n_removed,
       count(*) FILTER (WHERE NOT removed AND old IS DISTINCT FROM new) AS n_changed,
       count(*) FILTER (WHERE NOT removed AND old IS NOT DISTINCT FROM new) AS n_unchanged
FROM compared GROUP BY sn, day
