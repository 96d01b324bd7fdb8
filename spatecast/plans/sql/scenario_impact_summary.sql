-- uses: linear_recursive_forecast
SELECT watershed_id, scenario, sum(b.forecast_precip_mm) - sum(s.forecast_precip_mm) AS rain_removed_mm,
    max(s.predicted_wl_m) AS peak_wl_m, max(b.predicted_wl_m) - max(s.predicted_wl_m) AS peak_drop_m,
    count(*) FILTER (own.stage_rank < base.stage_rank) AS days_lower_stage,
    count(*) FILTER (own.stage_rank > base.stage_rank) AS days_higher_stage
FROM linear_scenario_forecast s
JOIN linear_recursive_forecast b USING (watershed_id, date)
JOIN stage_names own ON own.stage = s.water_level_stage
JOIN stage_names base ON base.stage = b.water_level_stage
WHERE scenario != 'baseline'
GROUP BY ALL
