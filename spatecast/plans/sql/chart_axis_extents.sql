-- uses: chart_series
SELECT watershed_id, greatest(min(chart_value) FILTER (axis = 'level') - 0.3, 0) AS y_min,
    greatest(max(chart_value) FILTER (axis = 'level'), max(stage_thresholds_m.major)) + 0.5 AS y_max,
    greatest(1.2 * max(chart_value) FILTER (axis = 'rain' AND panel = 'forecast'), 1) AS forecast_rain_max,
    greatest(1.2 * max(chart_value) FILTER (axis = 'rain' AND panel = 'model_test'), 1) AS test_rain_max
FROM chart_series JOIN watersheds USING (watershed_id)
GROUP BY watershed_id
