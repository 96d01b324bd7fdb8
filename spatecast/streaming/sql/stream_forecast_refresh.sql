-- uses: linear_recursive_forecast
SELECT * FROM linear_recursive_forecast
SEMI JOIN (FROM forecast_window WHERE rain_source = 'weather') USING (watershed_id)
