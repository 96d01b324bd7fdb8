-- uses: run_day_basin_rain
SELECT * FROM run_day_basin_rain QUALIFY run_date = max(run_date) OVER (PARTITION BY watershed_id)
