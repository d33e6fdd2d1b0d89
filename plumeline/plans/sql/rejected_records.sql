-- uses: parsed_readings_cte
SELECT pull_id, pos, requested_sn, CASE WHEN raw_timestamp IS NULL THEN 'absent' ELSE 'invalid' END AS reason,
       raw_timestamp, record
FROM typed WHERE "timestamp" IS NULL
