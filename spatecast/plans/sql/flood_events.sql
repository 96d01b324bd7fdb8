-- uses: observed_flood_stages
WITH high AS (
    SELECT *, date - lag(date) OVER (PARTITION BY watershed_id ORDER BY date) IS DISTINCT FROM 1 AS begins
    FROM observed_flood_stages
    WHERE stage_rank >= 1
), dated AS (
    SELECT *, max(date) FILTER (begins) OVER (PARTITION BY watershed_id ORDER BY date) AS start_date FROM high
), crested AS (
    SELECT *, max(wl_m) OVER (PARTITION BY watershed_id, start_date) AS crest FROM dated
)
SELECT e.watershed_id, start_date, max(date) AS end_date, count(*)::INT AS duration_days, max(crest) AS peak_wl_m,
    min(date) FILTER (crest - e.wl_m <= 1e-9) AS peak_date, arg_max(stage, e.wl_m) AS peak_stage,
    sum(precip_mm) AS event_rain_mm,
    (SELECT coalesce(sum(p.precip_mm), 0) FROM gauge_daily_clean p
     WHERE p.watershed_id = e.watershed_id AND p.date BETWEEN start_date - 7 AND start_date - 1) AS prior_rain_mm
FROM crested e JOIN gauge_daily_clean USING (watershed_id, date)
GROUP BY e.watershed_id, start_date
