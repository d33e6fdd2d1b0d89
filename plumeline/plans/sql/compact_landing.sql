-- uses: parsed_readings_cte
-- Per day of the pull, landed records by what the compaction does with them.
, ranked AS (
  SELECT pulled_at, row_number() OVER (PARTITION BY sn, "timestamp" ORDER BY pull_id, pos) AS from_oldest,
         row_number() OVER (PARTITION BY sn, "timestamp" ORDER BY pull_id DESC, pos DESC) AS from_newest
  FROM guarded
),
judged AS (
  SELECT CAST(pulled_at AS DATE) AS day, CASE WHEN 1 IN (from_oldest, from_newest) THEN 'kept' ELSE 'superseded' END AS fate FROM ranked
  UNION ALL SELECT CAST(pulled_at AS DATE), 'rejected' FROM typed WHERE "timestamp" IS NULL
),
logged AS (SELECT CAST(pulled_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n FROM reading_pulls GROUP BY 1)
SELECT day, any_value(n) AS n_landed, any_value(n) - count(*) AS n_repeated, count(*) FILTER (WHERE fate = 'rejected') AS n_rejected,
       count(*) FILTER (WHERE fate = 'superseded') AS n_superseded, count(*) FILTER (WHERE fate = 'kept') AS n_kept
FROM logged JOIN judged USING (day) GROUP BY day
