-- uses: linear_recursive_forecast
WITH thresholds AS (
    UNPIVOT (SELECT watershed_id, stage_thresholds_m.* FROM watersheds)
    ON "action", minor, moderate, major INTO NAME threshold_name VALUE threshold_m
), peaks AS (
    SELECT watershed_id, max(predicted_wl_m) AS peak_wl_m FROM linear_recursive_forecast GROUP BY ALL
)
SELECT watershed_id, threshold_name, threshold_m, min(date) AS first_date, max(date) AS last_date,
    arg_min(forecast_day, date) AS first_forecast_day, count(*) AS days_reached, peak_wl_m
FROM linear_recursive_forecast JOIN thresholds USING (watershed_id) JOIN peaks USING (watershed_id)
WHERE predicted_wl_m >= threshold_m - 1e-9
GROUP BY ALL
