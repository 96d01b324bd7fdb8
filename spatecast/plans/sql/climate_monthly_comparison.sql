-- uses: climate_month_year_means
WITH months AS (
    SELECT watershed_id, climate_period, "month",
        avg(precip_monthly_mean) AS precip_mean, min(precip_monthly_mean) AS precip_min,
        max(precip_monthly_mean) AS precip_max, avg(tmean_monthly_mean) AS tmean_mean,
        min(tmean_monthly_mean) AS tmean_min, max(tmean_monthly_mean) AS tmean_max
    FROM climate_month_year_means
    GROUP BY ALL
), past AS (
    SELECT watershed_id, "month", COLUMNS('(precip_.*|tmean_.*)') AS '\1_historical'
    FROM months
    WHERE climate_period = 'historical'
), future AS (
    SELECT watershed_id, "month", COLUMNS('(precip_.*|tmean_.*)') AS '\1_future'
    FROM months WHERE climate_period = 'future'
)
SELECT watershed_id, "month", monthname(make_date(2001, "month", 1)) AS month_name, COLUMNS('precip_.*|tmean_.*')
FROM past FULL JOIN future USING (watershed_id, "month")
WHERE watershed_id IN (SELECT watershed_id FROM past INTERSECT SELECT watershed_id FROM future)
