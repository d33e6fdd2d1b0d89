-- uses: wind_refreshed_cte
SELECT sn, "timestamp", ws, wd FROM wind
WHERE "timestamp" >= TIMESTAMP '2025-05-02 00:00:00' AND ws IS NOT NULL AND wd IS NOT NULL
ORDER BY sn, "timestamp"
