-- uses: forecast_cells
SELECT watershed_id, slug || '_next_14_day_water_level_forecast.csv' AS file_name, line_no, line
FROM watersheds JOIN (
    SELECT watershed_id, 1 AS line_no, string_agg(column_name, ',' ORDER BY column_no) AS line
    FROM forecast_cells
    WHERE forecast_day = 1
    GROUP BY watershed_id
    UNION ALL
    SELECT watershed_id, forecast_day + 1, string_agg(cell_text, ',' ORDER BY column_no)
    FROM forecast_cells GROUP BY ALL
) USING (watershed_id)
