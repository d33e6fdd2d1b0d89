-- uses: wind_refreshed_cte
SELECT * FROM wind
