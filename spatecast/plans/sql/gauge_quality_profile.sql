-- uses: gauge_lines, gauge_daily_clean
SELECT watershed_id, count(*) AS raw_rows, count(*) - count(DISTINCT stored) AS repeated_rows,
    count(*) FILTER (date IS NULL) AS bad_date_rows,
    count(date) FILTER (wl_m IS NULL) AS no_level_rows,
    count(date) FILTER (precip_mm IS NULL) AS no_rain_rows,
    max(timezone('UTC', landed_at)::DATE - date)::INT AS max_delay_days, min(date) AS first_date,
        max(date) AS last_date,
    (SELECT count(*) FROM gauge_daily_clean WHERE watershed_id = g.watershed_id AND reading_count > 1)
        AS multi_reading_days,
    (SELECT count(*) FROM gauge_daily_clean WHERE watershed_id = g.watershed_id AND reading_count = 0) AS absent_days
FROM gauge_lines g
GROUP BY watershed_id
