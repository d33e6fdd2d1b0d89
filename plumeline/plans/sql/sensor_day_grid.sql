-- Active roster sensors times the three days of the re-pull window ending on the run date.
SELECT r.sn, CAST(d.day AS DATE) AS day
FROM sensor_roster r,
     generate_series(DATE '2025-05-30', DATE '2025-06-01', INTERVAL 1 DAY) AS d(day)
WHERE r.retired_at IS NULL OR r.retired_at > TIMESTAMPTZ '2025-06-01 00:00:00+00'
