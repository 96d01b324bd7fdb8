-- uses: basin_average_rain, gauge_daily_clean
SELECT watershed_id, (date - run_date)::INT AS lead_days, count(*) AS pairs, avg(f.precip_mm - g.precip_mm) AS bias_mm,
    avg(abs(f.precip_mm - g.precip_mm)) AS mae_mm, sqrt(avg((f.precip_mm - g.precip_mm) ** 2)) AS rmse_mm
FROM basin_average_rain f JOIN gauge_daily_clean g USING (watershed_id, date)
WHERE endpoint = 'forecast' AND f.precip_mm IS NOT NULL AND date >= run_date AND wl_m IS NOT NULL
    AND NOT precip_was_filled
GROUP BY ALL
