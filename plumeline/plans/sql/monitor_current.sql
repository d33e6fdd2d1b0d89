-- The latest report of each monitor hour; valid unless invalidated.
SELECT site, hour_utc AT TIME ZONE 'UTC' AS hour_utc,
       arg_max(pm25, reported_at) AS pm25, arg_max(o3, reported_at) AS o3,
       arg_max(qualifier, reported_at) AS qualifier,
       arg_max(qualifier, reported_at) IN ('V', 'P') AS valid,
       max(reported_at) AT TIME ZONE 'UTC' AS reported_at
FROM monitor_hours GROUP BY site, hour_utc
