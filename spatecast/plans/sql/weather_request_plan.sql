-- uses: forecast_window
WITH needs AS (
    SELECT watershed_id, last_observed + 1 AS first_needed, forecast_end, DATE '2026-06-15' AS today,
        list_filter(forecast_points, lambda p: p.lat IS NOT NULL AND p.lon IS NOT NULL) AS points
    FROM forecast_window JOIN watersheds USING (watershed_id)
    WHERE rain_source = 'weather'
), requests AS (
    SELECT watershed_id, 'archive' AS endpoint, first_needed AS start_date, today - 15 AS end_date,
        NULL::INT AS past_days, NULL::INT AS forecast_days, points
    FROM needs
    WHERE today - first_needed >= 15
    UNION ALL
    SELECT watershed_id, 'forecast', greatest(first_needed, today - 14) AS start_date, forecast_end,
        greatest(today - start_date, 0)::INT, (forecast_end - today + 1)::INT, points
    FROM needs
)
SELECT * EXCLUDE (points),
    coalesce(array_to_string(list_transform(points, lambda p: printf('%.4f', p.lat)), ','), '') AS latitudes,
    coalesce(array_to_string(list_transform(points, lambda p: printf('%.4f', p.lon)), ','), '') AS longitudes
FROM requests
