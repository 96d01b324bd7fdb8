-- Lists of rain and levels run from the newest back.
-- uses: ridge_models, scenario_rain, ready_watersheds, forecast_context_tail, stage_names
WITH RECURSIVE walk AS (
    SELECT watershed_id, scenario, last_observed AS date, NULL::INT AS forecast_day,
        list_reverse(rain_tail) AS rains, list_reverse(level_tail) AS levels
    FROM forecast_context_tail
    JOIN ready_watersheds USING (watershed_id)
    JOIN (SELECT DISTINCT watershed_id, scenario FROM scenario_rain) USING (watershed_id)
    UNION ALL
    SELECT watershed_id, scenario, date, forecast_day, rains, list_prepend(intercept + list_sum(list_transform(
        rains[1:15] || [list_sum(rains[1:3]), list_sum(rains[1:7]), list_sum(rains[1:14]), list_sum(rains[1:30])]
            || levels[1:7]
            || [list_avg(levels[1:3]), list_avg(levels[1:7]), list_avg(levels[1:14]), levels[1] - levels[2]]
            || [sin(2 * pi() * dayofyear(date) / 365.25), cos(2 * pi() * dayofyear(date) / 365.25), month(date)],
        lambda x, i: weights[i] * (x - centers[i]) / scales[i])), levels[1:14])
    FROM (
        SELECT s.watershed_id, s.scenario, s.date, s.forecast_day, list_prepend(precip_mm, w.rains[1:29]) AS rains,
            levels
        FROM walk w
        JOIN scenario_rain s ON s.watershed_id = w.watershed_id AND s.scenario = w.scenario AND s.date = w.date + 1
    ) JOIN ridge_models USING (watershed_id)
    WHERE fitted_on = 'all'
), predicted AS (
    SELECT *, rains[1] AS forecast_precip_mm, levels[1] AS predicted_wl_m FROM walk WHERE forecast_day IS NOT NULL
)
SELECT watershed_id, scenario, date, forecast_day, forecast_precip_mm, predicted_wl_m, stage AS water_level_stage
FROM predicted JOIN watersheds USING (watershed_id) JOIN stage_names ON stage_rank = stage_rank_of(predicted_wl_m)
