-- uses: ready_watersheds, observed_days
SELECT watershed_id, slug, short_name, full_name, split_part(full_name, ',', 1) AS card_title,
    slug || '_index.html' AS dashboard_file, forecast_start, forecast_end,
    (max(date) - min(date)) / 365.25::DOUBLE AS record_years, DATE '2026-06-15' AS run_date,
    '2026-06-15 10:30 PM EDT' AS updated_label
FROM watersheds
JOIN ready_watersheds USING (watershed_id)
JOIN forecast_window USING (watershed_id)
JOIN observed_days USING (watershed_id)
GROUP BY ALL
