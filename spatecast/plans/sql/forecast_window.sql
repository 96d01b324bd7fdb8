-- uses: gauge_daily_clean
SELECT watershed_id, last_observed,
    greatest(DATE '2026-06-15' + (lower(start_mode) = 'tomorrow')::INT, last_observed + 1) AS forecast_start,
    forecast_start + 13 AS forecast_end, (forecast_end - last_observed)::INT AS needed_days,
    needed_days - 14 AS bridge_days, if(last_date >= forecast_end, 'gauge', 'weather') AS rain_source
FROM watersheds JOIN (
    SELECT watershed_id, max(date) AS last_date, max(date) FILTER (wl_m IS NOT NULL) AS last_observed
    FROM gauge_daily_clean
    GROUP BY ALL
) USING (watershed_id)
WHERE last_observed IS NOT NULL AND lower(start_mode) IN ('today', 'tomorrow')
