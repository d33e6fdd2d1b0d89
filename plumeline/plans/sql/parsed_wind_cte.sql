-- Distinct landed records of the raw endpoint, typed from the literal dotted keys, then guarded.
WITH landed AS (
  SELECT DISTINCT ON (pull_id, pos) pull_id, pos, pulled_at, requested_sn, requested_day, record FROM wind_pulls
),
leaves AS (
  SELECT pull_id, pos, pulled_at AT TIME ZONE 'UTC' AS pulled_at, requested_sn, requested_day,
         coalesce(json(record)->>'sn', requested_sn) AS sn, json(record)->>'timestamp' AS raw_timestamp,
         json_extract_string(json(record), '$."met.ws"') AS ws, json_extract_string(json(record), '$."met.wd"') AS wd
  FROM landed
),
wparsed AS (
  SELECT pull_id, pos, pulled_at, requested_sn, requested_day, sn,
         CASE WHEN regexp_matches(raw_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(substr(raw_timestamp, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS "timestamp",
         CASE WHEN regexp_matches(trim(ws), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(ws) AS DOUBLE) END AS ws,
         CASE WHEN regexp_matches(trim(wd), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(wd) AS DOUBLE) END AS wd
  FROM leaves
),
wvalid AS (SELECT * FROM wparsed WHERE "timestamp" IS NOT NULL),
wguarded AS (
  SELECT pull_id, pos, pulled_at, requested_sn, requested_day, sn, "timestamp",
         CASE WHEN ws BETWEEN 0 AND 50 THEN ws END AS ws, CASE WHEN wd BETWEEN 0 AND 360 THEN wd END AS wd
  FROM wvalid
)
