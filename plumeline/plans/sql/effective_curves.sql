-- Which line each reporting sensor uses per pollutant.
WITH lines AS (
  SELECT * FROM curve_rows
  QUALIFY row_number() OVER (PARTITION BY sensor_id, pollutant ORDER BY line_no) = 1
),
sensors AS (SELECT DISTINCT sn FROM sensor_minutes),
pool AS (SELECT line_no FROM lines WHERE pollutant = 'PM2.5' AND sensor_id = 'NETWORK_POOL'),
pm AS (
  SELECT s.sn, 'PM2.5' AS pollutant,
         CASE WHEN s.sn = 'AQS-100001' THEN 'excluded'
              WHEN s.sn = 'AQS-100002' OR l.line_no IS NULL THEN
                   CASE WHEN (SELECT count(*) FROM pool) > 0 THEN 'pool' ELSE 'none' END
              ELSE 'own' END AS source,
         l.line_no AS own_line
  FROM sensors s LEFT JOIN lines l ON l.sensor_id = s.sn AND l.pollutant = 'PM2.5'
),
o3 AS (
  SELECT s.sn, 'O3' AS pollutant,
         CASE WHEN s.sn = 'AQS-100001' THEN 'excluded'
              WHEN s.sn = 'AQS-100002' OR l.line_no IS NULL THEN 'none'
              ELSE 'own' END AS source,
         l.line_no AS own_line
  FROM sensors s LEFT JOIN lines l ON l.sensor_id = s.sn AND l.pollutant = 'O3'
)
SELECT sn, pollutant, source,
       CASE WHEN source = 'own' THEN own_line WHEN source = 'pool' THEN (SELECT min(line_no) FROM pool) END AS line_no
FROM pm
UNION ALL
SELECT sn, pollutant, source, CASE WHEN source = 'own' THEN own_line END AS line_no FROM o3
