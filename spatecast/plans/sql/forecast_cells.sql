-- Every cell of the wide table as text, with its column's name and label.
-- uses: forecast_wide_table
WITH headings(column_no, column_name, label) AS (VALUES
    (1, 'date', 'Date'), (2, 'forecast_day', 'Forecast Day'), (3, 'forecast_precip_mm', 'Forecast Precip (mm)'),
    (4, 'predicted_wl_m', 'Predicted WL (m)'), (5, 'water_level_stage', 'Water Level Stage'),
    (6, 'runoff_reduction_10pct_predicted_wl_m', 'Runoff Reduction 10% Predicted WL (m)'),
    (7, 'runoff_reduction_10pct_water_level_stage', 'Runoff Reduction 10% Water Level Stage'),
    (8, 'runoff_reduction_20pct_predicted_wl_m', 'Runoff Reduction 20% Predicted WL (m)'),
    (9, 'runoff_reduction_20pct_water_level_stage', 'Runoff Reduction 20% Water Level Stage'),
    (10, 'storage_2_5mm_predicted_wl_m', 'Storage 2.5 mm Predicted WL (m)'),
    (11, 'storage_2_5mm_water_level_stage', 'Storage 2.5 mm Water Level Stage'),
    (12, 'storage_5mm_predicted_wl_m', 'Storage 5 mm Predicted WL (m)'),
    (13, 'storage_5mm_water_level_stage', 'Storage 5 mm Water Level Stage')
), plain AS (
    SELECT watershed_id, forecast_day, headings.*, to_json(t) ->> column_name AS shown,
        try_cast(shown AS DOUBLE) AS amount
    FROM forecast_wide_table t, headings
)
SELECT watershed_id, forecast_day, column_no, column_name, label,
    coalesce(if(regexp_matches(column_name, '_mm?$'), printf('%.2f', to_cents(amount)), shown), '') AS cell_text
FROM plain
