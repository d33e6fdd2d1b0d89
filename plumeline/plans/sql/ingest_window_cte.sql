-- uses: parsed_readings_cte
-- The default run's batch: guarded rows requested in the three-day window ending 2025-06-01.
, batch AS (SELECT * FROM guarded WHERE requested_day BETWEEN DATE '2025-05-30' AND DATE '2025-06-01')
