-- uses: run_day_basin_rain
SELECT * EXCLUDE (run_date) FROM run_day_basin_rain WHERE run_date = DATE '2026-06-15'
