-- The merged basin rain as each run day saw it.
-- uses: basin_average_rain
WITH last_responses AS (
    SELECT response_id
    FROM weather_response_check JOIN weather_responses USING (response_id, watershed_id, endpoint)
    WHERE status = 'ok' AND endpoint IN ('archive', 'forecast')
    QUALIFY row_number() OVER (
        PARTITION BY watershed_id, endpoint, run_date ORDER BY fetched_at DESC, response_id DESC
    ) = 1
)
SELECT watershed_id, date, precip_mm, point_count, endpoint, run_date
FROM basin_average_rain JOIN last_responses USING (response_id)
QUALIFY row_number() OVER (PARTITION BY watershed_id, run_date, date ORDER BY endpoint = 'forecast' DESC) = 1
