-- uses: ingest_window_cte
, latest AS (
  SELECT sn, "timestamp",
         arg_max_null(pm1, pull_id::HUGEINT * 2147483648 + pos) AS pm1,
         arg_max_null(pm25, pull_id::HUGEINT * 2147483648 + pos) AS pm25,
         arg_max_null(pm10, pull_id::HUGEINT * 2147483648 + pos) AS pm10,
         arg_max_null(co, pull_id::HUGEINT * 2147483648 + pos) AS co,
         arg_max_null("no", pull_id::HUGEINT * 2147483648 + pos) AS "no",
         arg_max_null(no2, pull_id::HUGEINT * 2147483648 + pos) AS no2,
         arg_max_null(o3, pull_id::HUGEINT * 2147483648 + pos) AS o3,
         arg_max_null(rh, pull_id::HUGEINT * 2147483648 + pos) AS rh,
         arg_max_null("temp", pull_id::HUGEINT * 2147483648 + pos) AS "temp",
         arg_min_null(geo_lat, pull_id::HUGEINT * 2147483648 + pos) AS geo_lat,
         arg_min_null(geo_lon, pull_id::HUGEINT * 2147483648 + pos) AS geo_lon
  FROM batch GROUP BY sn, "timestamp"
),
stored AS (
  SELECT sn, "timestamp" AT TIME ZONE 'UTC' AS "timestamp", geo_lat, geo_lon, pm1, pm25, pm10, co, "no", no2,
         o3, rh, "temp", ingested_at AT TIME ZONE 'UTC' AS ingested_at
  FROM sensor_minutes
)
SELECT coalesce(s.sn, l.sn) AS sn, coalesce(s."timestamp", l."timestamp") AS "timestamp",
       CASE WHEN s.sn IS NOT NULL THEN s.geo_lat ELSE l.geo_lat END AS geo_lat,
       CASE WHEN s.sn IS NOT NULL THEN s.geo_lon ELSE l.geo_lon END AS geo_lon,
       CASE WHEN l.sn IS NOT NULL THEN l.pm1 ELSE s.pm1 END AS pm1,
       CASE WHEN l.sn IS NOT NULL THEN l.pm25 ELSE s.pm25 END AS pm25,
       CASE WHEN l.sn IS NOT NULL THEN l.pm10 ELSE s.pm10 END AS pm10,
       CASE WHEN l.sn IS NOT NULL THEN l.co ELSE s.co END AS co,
       CASE WHEN l.sn IS NOT NULL THEN l."no" ELSE s."no" END AS "no",
       CASE WHEN l.sn IS NOT NULL THEN l.no2 ELSE s.no2 END AS no2,
       CASE WHEN l.sn IS NOT NULL THEN l.o3 ELSE s.o3 END AS o3,
       CASE WHEN l.sn IS NOT NULL THEN l.rh ELSE s.rh END AS rh,
       CASE WHEN l.sn IS NOT NULL THEN l."temp" ELSE s."temp" END AS "temp",
       CASE WHEN l.sn IS NOT NULL THEN TIMESTAMP '2025-06-01 00:00:00' ELSE s.ingested_at END AS ingested_at
FROM stored s FULL OUTER JOIN latest l ON s.sn = l.sn AND s."timestamp" = l."timestamp"
