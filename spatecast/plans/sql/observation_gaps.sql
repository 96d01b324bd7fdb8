-- uses: observed_days
SELECT a.watershed_id, a.date + 1 AS gap_start, b.date - 1 AS gap_end, count(*) AS missing_days,
    count(*) FILTER (d.reading_count = 0) AS absent_days, sum(d.precip_mm) AS skipped_rain_mm,
    a.wl_m AS level_before_m, b.wl_m AS level_after_m
FROM observed_days a
JOIN observed_days b ON b.watershed_id = a.watershed_id AND b.step = a.step + 1 AND b.date > a.date + 1
JOIN gauge_daily_clean d ON d.watershed_id = a.watershed_id AND d.wl_m IS NULL AND d.date > a.date AND d.date < b.date
GROUP BY ALL
