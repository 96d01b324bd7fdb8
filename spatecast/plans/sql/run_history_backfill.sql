-- uses: gauge_lines
SELECT run_id, watershed_id, run_date, observed_days, last_observed,
    greatest(run_date + (lower(start_mode) = 'tomorrow')::INT, last_observed + 1) AS forecast_start,
    forecast_start + 13 AS forecast_end, (forecast_end - last_observed)::INT AS needed_days,
    if(last_date >= forecast_end, 'gauge', 'weather') AS rain_source
FROM watersheds JOIN (
    SELECT run_id, watershed_id, timezone('America/New_York', min(started_at))::DATE AS run_date,
        max(date) AS last_date,
        count(DISTINCT date) FILTER (wl_m IS NOT NULL) AS observed_days,
        max(date) FILTER (wl_m IS NOT NULL) AS last_observed
    FROM job_runs JOIN gauge_lines ON landed_at <= started_at
    GROUP BY run_id, watershed_id
) USING (watershed_id)
WHERE last_observed IS NOT NULL AND lower(start_mode) IN ('today', 'tomorrow')
