-- Every day from the one after the last observed level to the end of the forecast.
-- uses: forecast_window
SELECT *, unnest(generate_series(last_observed + 1, forecast_end, INTERVAL 1 DAY))::DATE AS date FROM forecast_window
