-- The days with a level, numbered from 1 within their watershed.
-- uses: gauge_daily_clean
SELECT watershed_id, date, wl_m, precip_mm, row_number() OVER (PARTITION BY watershed_id ORDER BY date) AS step
FROM gauge_daily_clean
WHERE wl_m IS NOT NULL
