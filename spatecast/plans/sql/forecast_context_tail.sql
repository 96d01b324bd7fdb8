-- uses: observed_days
SELECT watershed_id, max(date) AS last_observed,
    list(precip_mm ORDER BY date) FILTER (age < 42) AS rain_tail,
    list(wl_m ORDER BY date) FILTER (age < 27) AS level_tail,
    list(date ORDER BY date) FILTER (age < 13) AS date_tail,
    count(*) >= 29 AS row_ready, count(*) >= 42 AS sequence_ready
FROM (SELECT *, max(step) OVER (PARTITION BY watershed_id) - step AS age FROM observed_days)
GROUP BY watershed_id
