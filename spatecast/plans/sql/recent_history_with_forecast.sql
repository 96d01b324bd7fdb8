-- uses: linear_scenario_forecast
SELECT watershed_id, 'observed' AS series, date, NULL::INT AS forecast_day, wl_m, precip_mm
FROM observed_days JOIN ready_watersheds USING (watershed_id)
QUALIFY step > max(step) OVER (PARTITION BY watershed_id) - 60
UNION ALL
SELECT watershed_id, scenario, date, forecast_day, predicted_wl_m, forecast_precip_mm FROM linear_scenario_forecast
