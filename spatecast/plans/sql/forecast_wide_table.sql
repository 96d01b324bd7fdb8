-- uses: linear_recursive_forecast
SELECT base.*,
    a.predicted_wl_m AS runoff_reduction_10pct_predicted_wl_m,
    a.water_level_stage AS runoff_reduction_10pct_water_level_stage,
    b.predicted_wl_m AS runoff_reduction_20pct_predicted_wl_m,
    b.water_level_stage AS runoff_reduction_20pct_water_level_stage,
    c.predicted_wl_m AS storage_2_5mm_predicted_wl_m, c.water_level_stage AS storage_2_5mm_water_level_stage,
    d.predicted_wl_m AS storage_5mm_predicted_wl_m, d.water_level_stage AS storage_5mm_water_level_stage
FROM linear_recursive_forecast base
LEFT JOIN (FROM linear_scenario_forecast WHERE scenario = 'runoff_reduction_10pct') a USING (watershed_id, date)
LEFT JOIN (FROM linear_scenario_forecast WHERE scenario = 'runoff_reduction_20pct') b USING (watershed_id, date)
LEFT JOIN (FROM linear_scenario_forecast WHERE scenario = 'storage_2_5mm') c USING (watershed_id, date)
LEFT JOIN (FROM linear_scenario_forecast WHERE scenario = 'storage_5mm') d USING (watershed_id, date)
