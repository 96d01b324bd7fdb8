-- uses: forecast_rain_inputs
SELECT watershed_id, coalesce(levels, 0) AS observed_days,
    CASE WHEN levels IS NULL THEN 'no_readings'
        WHEN levels = 0 THEN 'no_levels'
        WHEN lower(start_mode) NOT IN ('today', 'tomorrow') THEN 'bad_start_mode'
        WHEN c.status = 'short' THEN 'rain_short'
        WHEN levels < 30 THEN 'no_model_rows'
        WHEN levels < 47 THEN 'too_few_sequences'
        WHEN watershed_id IN (SELECT watershed_id FROM forecast_rain_inputs WHERE precip_mm IS NULL) THEN 'rain_missing'
        ELSE 'ok' END AS status,
    coalesce(c.status = 'partial_points', false) AS point_warning
FROM watersheds
LEFT JOIN (SELECT watershed_id, count(wl_m) AS levels FROM gauge_daily_clean GROUP BY ALL) USING (watershed_id)
LEFT JOIN rain_coverage_check c USING (watershed_id)
