-- uses: climate_daily_means
SELECT watershed_id, year(date)::INT AS "year", coalesce(sum(precip_mm_day), 0) AS annual_precip_mm,
    avg(tmean_c) AS avg_tmean_c, count(*) AS day_count
FROM climate_daily_means
WHERE climate_period = 'future'
GROUP BY ALL
