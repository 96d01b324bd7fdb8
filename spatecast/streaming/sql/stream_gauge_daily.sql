-- uses: gauge_daily_clean
SELECT watershed_id, date, wl_m, precip_mm, reading_count FROM gauge_daily_clean WHERE reading_count > 0
