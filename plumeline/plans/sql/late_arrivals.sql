-- uses: parsed_readings_cte
, firsts AS (
  SELECT sn, "timestamp", arg_min(pulled_at, pull_id::HUGEINT * 2147483648 + pos) AS first_pulled
  FROM guarded GROUP BY 1, 2
)
SELECT sn, CAST("timestamp" AS DATE) AS day, count(*)::BIGINT AS n_keys,
       count_if(first_pulled >= CAST(CAST("timestamp" AS DATE) + INTERVAL 3 DAY AS TIMESTAMP))::BIGINT AS n_late,
       max(epoch_us(first_pulled) - epoch_us("timestamp")) / 3.6e9 AS max_delay_h
FROM firsts GROUP BY 1, 2
