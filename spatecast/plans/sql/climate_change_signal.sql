-- uses: climate_monthly_comparison
WITH trends AS (
    SELECT watershed_id, "month", count(*) AS found, regr_slope(tmean_monthly_mean, "year") AS slope
    FROM climate_month_year_means
    WHERE climate_period = 'future' AND tmean_monthly_mean IS NOT NULL
    GROUP BY ALL
)
SELECT watershed_id, "month", tmean_mean_future - tmean_mean_historical AS tmean_change_c,
    precip_mean_future / nullif(precip_mean_historical, 0) AS precip_ratio, coalesce(found, 0) AS trend_years,
    CASE WHEN found >= 2 THEN 10 * slope END AS warming_c_per_decade
FROM climate_monthly_comparison LEFT JOIN trends USING (watershed_id, "month")
