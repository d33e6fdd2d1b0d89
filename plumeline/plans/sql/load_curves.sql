-- The calibration sheet, one row per line.
SELECT line_no, sensor_id, site, district, pollutant, model, n_coloc_hours, insample_r2, expected_field_r2,
       b_intercept, b_pm25_raw, b_pm1_raw, b_pm10_raw, b_o3_ppm, b_met_rh, b_met_temp, input_units, output_units,
       formula, notes
FROM curve_rows
