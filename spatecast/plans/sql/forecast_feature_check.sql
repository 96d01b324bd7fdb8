-- uses: forecast_rain_inputs, observed_days, feature_names
WITH appended AS (
    SELECT watershed_id, date, is_future, row_number() OVER w - 1 AS earlier,
        list_reverse(list(precip_mm) OVER (w ROWS 29 PRECEDING)) AS rain_back
    FROM (
        SELECT watershed_id, date, precip_mm, false AS is_future FROM observed_days
        UNION ALL
        SELECT watershed_id, date, precip_mm, true FROM forecast_rain_inputs
    )
    WINDOW w AS (PARTITION BY watershed_id ORDER BY date)
), reaches AS (
    SELECT *, try_cast(regexp_extract(feature, '\d+') AS INT) AS n FROM feature_names
)
SELECT watershed_id, date, coalesce(list(feature ORDER BY place) FILTER (feature IS NOT NULL), []) AS missing_features,
    count(feature) = 0 AS is_complete
FROM (FROM appended WHERE is_future) LEFT JOIN reaches ON CASE
    WHEN feature LIKE 'precip_lag%' THEN rain_back[n + 1] IS NULL
    WHEN feature LIKE 'precip_sum%' THEN list_count(rain_back[1:n]) < n
    WHEN feature = 'wl_change_1d' THEN earlier < 2
    ELSE earlier < n END
GROUP BY ALL
