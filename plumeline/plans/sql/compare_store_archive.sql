-- Store against archive by key, per UTC day.
WITH j AS (
  SELECT coalesce(s.sn, a.sn) AS sn, CAST(coalesce(s."timestamp", a."timestamp") AT TIME ZONE 'UTC' AS DATE) AS day,
         s.sn IS NOT NULL AS in_s, a.sn IS NOT NULL AS in_a,
         (s.pm1 IS DISTINCT FROM a.pm1 OR s.pm25 IS DISTINCT FROM a.pm25 OR s.pm10 IS DISTINCT FROM a.pm10
          OR s.co IS DISTINCT FROM a.co OR s."no" IS DISTINCT FROM a."no" OR s.no2 IS DISTINCT FROM a.no2
          OR s.o3 IS DISTINCT FROM a.o3 OR s.rh IS DISTINCT FROM a.rh OR s."temp" IS DISTINCT FROM a."temp"
          OR s.geo_lat IS DISTINCT FROM a.geo_lat OR s.geo_lon IS DISTINCT FROM a.geo_lon) AS differs,
         ((s.pm1 IS NULL) <> (a.pm1 IS NULL))::INT + ((s.pm25 IS NULL) <> (a.pm25 IS NULL))::INT
         + ((s.pm10 IS NULL) <> (a.pm10 IS NULL))::INT + ((s.co IS NULL) <> (a.co IS NULL))::INT
         + ((s."no" IS NULL) <> (a."no" IS NULL))::INT + ((s.no2 IS NULL) <> (a.no2 IS NULL))::INT
         + ((s.o3 IS NULL) <> (a.o3 IS NULL))::INT + ((s.rh IS NULL) <> (a.rh IS NULL))::INT
         + ((s."temp" IS NULL) <> (a."temp" IS NULL))::INT + ((s.geo_lat IS NULL) <> (a.geo_lat IS NULL))::INT
         + ((s.geo_lon IS NULL) <> (a.geo_lon IS NULL))::INT AS nulls,
         greatest(abs(s.pm1 - a.pm1), abs(s.pm25 - a.pm25), abs(s.pm10 - a.pm10), abs(s.co - a.co),
                  abs(s."no" - a."no"), abs(s.no2 - a.no2), abs(s.o3 - a.o3), abs(s.rh - a.rh),
                  abs(s."temp" - a."temp"), abs(s.geo_lat - a.geo_lat), abs(s.geo_lon - a.geo_lon)) AS max_diff
  FROM sensor_minutes s FULL OUTER JOIN archived_minutes a ON s.sn = a.sn AND s."timestamp" = a."timestamp"
)
SELECT day, count(*) FILTER (WHERE in_s AND NOT in_a)::BIGINT AS only_store, count(*) FILTER (WHERE in_a AND NOT in_s)::BIGINT AS only_archive,
       count(*) FILTER (WHERE in_s AND in_a)::BIGINT AS both, count(*) FILTER (WHERE in_s AND in_a AND differs)::BIGINT AS n_diff,
       coalesce(sum(nulls) FILTER (WHERE in_s AND in_a), 0)::BIGINT AS null_mismatch,
       max(max_diff) FILTER (WHERE in_s AND in_a) AS max_abs_diff
FROM j GROUP BY day
