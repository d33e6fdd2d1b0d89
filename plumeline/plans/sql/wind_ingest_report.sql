-- uses: parsed_wind_cte
, tagged AS (
  SELECT *, max(CASE WHEN attempt = 1 THEN pull_id END)
              OVER (PARTITION BY sn, requested_day, endpoint ORDER BY pull_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fid
  FROM pull_attempts WHERE endpoint = 'raw'
),
fetches AS (SELECT fid, sn, requested_day AS day, bool_or(ok) AS ok FROM tagged GROUP BY fid, sn, requested_day),
fails AS (SELECT * FROM fetches WHERE NOT ok AND day BETWEEN DATE '2025-05-30' AND DATE '2025-06-01')
SELECT (SELECT count(*) FROM wguarded WHERE requested_day BETWEEN DATE '2025-05-30' AND DATE '2025-06-01')::BIGINT AS rows,
       (SELECT count(*) FROM fails)::BIGINT AS failures,
       coalesce((SELECT list_sort(list(DISTINCT sn)) FROM fails), []::VARCHAR[]) AS failed_sensors
