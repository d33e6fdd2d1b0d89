-- uses: refreshed_cte
SELECT '2025-06-01 00:00:00' AS generated_utc, count(*)::BIGINT AS n_records, count(DISTINCT sn)::BIGINT AS n_sensors,
       strftime(min("timestamp"), '%Y-%m-%d %H:%M:%S') AS first_obs, strftime(max("timestamp"), '%Y-%m-%d %H:%M:%S') AS last_obs,
       'per-unit size-bin PM2.5 and linear O3, pooled PM2.5 fallback' AS calibration,
       (count(*) FILTER (WHERE "timestamp" >= TIMESTAMP '2025-05-24 00:00:00'))::BIGINT AS feed_rows,
       ['latest.csv', 'status.csv', 'hourly_30d.csv', 'app_feed.parquet', 'app_feed.csv.gz', 'wind_30d.parquet'] AS artifacts
FROM refreshed
