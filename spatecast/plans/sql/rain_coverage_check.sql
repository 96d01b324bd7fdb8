-- uses: needed_days, basin_rain_refresh
SELECT *, CASE WHEN available_days < needed_days THEN 'short'
    WHEN min_point_count < expected_points THEN 'partial_points' ELSE 'ok' END AS status
FROM (
    SELECT watershed_id, n.needed_days, count(endpoint) AS available_days,
        min(date) FILTER (endpoint IS NULL) AS first_missing_date, min(point_count) AS min_point_count,
        len(forecast_points)::INT AS expected_points
    FROM needed_days n JOIN watersheds USING (watershed_id) LEFT JOIN basin_rain_refresh USING (watershed_id, date)
    WHERE rain_source = 'weather'
    GROUP BY ALL
)
