-- uses: linear_recursive_forecast, linear_holdout_predictions
SELECT watershed_id, panel, series, date, axis, to_cents(amount) AS chart_value
FROM (
    SELECT watershed_id, 'model_test' AS panel, 'Observed' AS series, date, 'level' AS axis, wl_m AS amount
    FROM observed_days
    UNION ALL
    SELECT watershed_id, 'model_test', 'Precipitation', date, 'rain', precip_mm FROM observed_days
    UNION ALL
    SELECT watershed_id, 'model_test', 'Estimated', date, 'level', predicted_wl_m FROM linear_holdout_predictions
    UNION ALL
    SELECT watershed_id, 'forecast', 'Forecast precipitation', date, 'rain', forecast_precip_mm
    FROM linear_recursive_forecast
    UNION ALL
    SELECT watershed_id, 'forecast', if(scenario = 'baseline', 'Forecast water-level', scenario), date, 'level',
        predicted_wl_m
    FROM linear_scenario_forecast
) JOIN ready_watersheds USING (watershed_id)
WHERE panel = 'forecast' OR date >= DATE '2025-01-01'
