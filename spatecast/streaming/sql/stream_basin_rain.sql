-- uses: basin_average_rain
SELECT watershed_id, date, precip_mm, point_count, endpoint, response_id,
    count(*) OVER (PARTITION BY watershed_id, date) AS versions
FROM basin_average_rain JOIN (SELECT DISTINCT response_id, fetched_at FROM weather_responses) USING (response_id)
WHERE endpoint IN ('archive', 'forecast')
QUALIFY row_number() OVER (
    PARTITION BY watershed_id, date ORDER BY run_date DESC, endpoint = 'forecast' DESC, fetched_at DESC,
        response_id DESC
) = 1
