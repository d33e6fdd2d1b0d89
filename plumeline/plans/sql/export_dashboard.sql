-- uses: refreshed_cte
, hours AS (SELECT DISTINCT sn, date_trunc('hour', "timestamp") AS hour_utc FROM refreshed)
SELECT 'latest' AS artifact, count(DISTINCT sn)::BIGINT AS n_rows FROM refreshed WHERE "timestamp" >= TIMESTAMP '2025-05-31 12:00:00'
UNION ALL SELECT 'status', count(DISTINCT sn)::BIGINT FROM refreshed
UNION ALL SELECT 'hourly_30d', count(*)::BIGINT FROM hours WHERE hour_utc >= TIMESTAMP '2025-05-02 00:00:00'
