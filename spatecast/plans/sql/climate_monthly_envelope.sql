-- uses: climate_monthly_comparison
SELECT watershed_id, split_part(band, ' ', 1) AS "variable", split_part(band, ' ', 2) AS climate_period, "month",
    month_name, mean_value, min_value, max_value
FROM climate_monthly_comparison, LATERAL (VALUES
    ('precip historical', precip_mean_historical, precip_min_historical, precip_max_historical),
    ('tmean historical', tmean_mean_historical, tmean_min_historical, tmean_max_historical),
    ('precip future', precip_mean_future, precip_min_future, precip_max_future),
    ('tmean future', tmean_mean_future, tmean_min_future, tmean_max_future)
) AS bands(band, mean_value, min_value, max_value)
