-- uses: climate_daily_means
SELECT watershed_id, climate_period, year(date)::INT AS "year", month(date)::INT AS "month", count(*) AS day_count,
    avg(precip_mm_day) AS precip_monthly_mean, avg(tmean_c) AS tmean_monthly_mean
FROM climate_daily_means
WHERE (climate_period = 'historical' AND year(date) BETWEEN 1970 AND 2010)
    OR (climate_period = 'future' AND year(date) BETWEEN 2026 AND 2100)
GROUP BY ALL
