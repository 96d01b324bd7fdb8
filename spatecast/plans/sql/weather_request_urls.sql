-- uses: weather_request_plan
SELECT watershed_id, endpoint, concat_ws('&',
    concat('latitude=', replace(latitudes, ',', '%2C')), concat('longitude=', replace(longitudes, ',', '%2C')),
    'daily=precipitation_sum&timezone=America%2FNew_York',
    CASE WHEN endpoint = 'archive' THEN concat('start_date=', start_date, '&end_date=', end_date) END,
    'forecast_days=' || forecast_days, 'past_days=' || nullif(past_days, 0)) AS query_string
FROM weather_request_plan
