-- uses: needed_days, observed_days
SELECT watershed_id, 'forecast' AS panel, date AS tick_date, strftime(date, '%B %-d, %Y') AS label
FROM needed_days
WHERE date >= forecast_start
UNION ALL
SELECT watershed_id, 'model_test', first_day::DATE, strftime(first_day, '%b %Y')
FROM (
    SELECT watershed_id,
        unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH)) AS first_day
    FROM observed_days JOIN forecast_window USING (watershed_id)
    WHERE date >= DATE '2025-01-01'
    GROUP BY watershed_id
)
