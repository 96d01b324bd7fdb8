-- uses: forecast_cells
SELECT * EXCLUDE (column_name) FROM forecast_cells
