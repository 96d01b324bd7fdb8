-- uses: rain_coverage_check
SELECT watershed_id, date, CASE WHEN date >= forecast_start THEN (date - forecast_start + 1)::INT END AS forecast_day,
    if(rain_source = 'gauge', g.precip_mm, w.precip_mm) AS precip_mm, rain_source
FROM needed_days
LEFT JOIN gauge_daily_clean g USING (watershed_id, date)
LEFT JOIN basin_rain_refresh w USING (watershed_id, date)
WHERE watershed_id NOT IN (SELECT watershed_id FROM rain_coverage_check WHERE status = 'short')
