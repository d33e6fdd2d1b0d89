-- Calibration pairs on several lines, the winning (lowest) line and the others ascending.
SELECT sensor_id, pollutant, count(*)::BIGINT AS n_lines, min(line_no) AS winning_line,
       list_sort(list(line_no))[2:] AS other_lines
FROM curve_rows GROUP BY 1, 2 HAVING count(*) >= 2
