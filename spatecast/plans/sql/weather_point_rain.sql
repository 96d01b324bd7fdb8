-- uses: weather_response_check
SELECT response_id, watershed_id, endpoint, point_id, day_no, readable_date(entry) AS date,
    readable_number(rain) AS precip_mm
FROM (
    SELECT response_id, watershed_id, endpoint, point_id, generate_subscripts(times, 1)::INT AS day_no,
        unnest(times) AS entry, unnest(rains) AS rain
    FROM weather_response_check JOIN response_points USING (response_id)
    WHERE status = 'ok'
)
