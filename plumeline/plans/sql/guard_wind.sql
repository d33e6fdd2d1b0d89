-- uses: parsed_wind_cte
SELECT pull_id, pos, pulled_at, sn, "timestamp", ws, wd FROM wguarded
