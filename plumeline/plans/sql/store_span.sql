-- uses: refreshed_cte
SELECT min("timestamp") AS first_obs, max("timestamp") AS last_obs, count(*)::BIGINT AS n_records,
       count(DISTINCT sn)::BIGINT AS n_sensors
FROM refreshed
