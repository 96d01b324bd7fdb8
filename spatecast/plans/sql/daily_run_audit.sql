-- uses: model_rows, climate_daily_means, basin_rain_refresh, watershed_boundary_load, input_validation_report
WITH counts (step, rows_read, rows_dropped, rows_refused, rows_out) AS (
    SELECT 'gauge_days', count(*), count(*) - count(date), 0, (SELECT count(*) FROM gauge_daily_clean) FROM gauge_lines
    UNION ALL
    SELECT 'climate_days', count(*), count(*) - count(readable_date(reading_date)), 0,
        (SELECT count(*) FROM climate_daily_means)
    FROM climate_readings
    UNION ALL
    SELECT 'model_rows', count(*), count(*) - count(split), 0, count(split)
    FROM gauge_daily_clean LEFT JOIN model_rows USING (watershed_id, date)
    UNION ALL
    SELECT 'basin_rain', count(*),
        count(*) FILTER (status = 'ok')
            - count(DISTINCT (watershed_id, endpoint)) FILTER (status = 'ok' AND endpoint IN ('archive', 'forecast')),
        count(*) FILTER (status != 'ok'), (SELECT count(*) FROM basin_rain_refresh)
    FROM weather_responses JOIN weather_response_check USING (response_id, watershed_id, endpoint)
    WHERE run_date = DATE '2026-06-15'
    UNION ALL
    SELECT 'boundaries', count(*), count(*) - count(feature_no), 0, (SELECT count(*) FROM watershed_boundary_load)
    FROM boundary_files
    LEFT JOIN (SELECT watershed_id, file_kind, min(feature_no) AS feature_no FROM watershed_boundary_load GROUP BY ALL)
        USING (watershed_id, file_kind)
    UNION ALL
    SELECT 'scenarios', count(*), 0, count(*) FILTER (NOT usable), count(*) FILTER (usable)
    FROM (SELECT kind IN ('multiply', 'storage') AND column_prefix != 'baseline' AS usable FROM rain_scenarios)
    UNION ALL
    SELECT 'validation', count(*), 0, count(*) FILTER (status != 'ok'), count(*) FILTER (status = 'ok')
    FROM input_validation_report
)
SELECT DATE '2026-06-15' AS run_date, * FROM counts
