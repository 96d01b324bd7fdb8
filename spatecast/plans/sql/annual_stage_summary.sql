-- uses: observed_flood_stages
SELECT watershed_id, year(date)::INT AS "year", count(*) AS observed_days, avg(wl_m) AS mean_wl_m,
    max(wl_m) AS peak_wl_m, min(date) FILTER (crest - wl_m <= 1e-9) AS peak_date, arg_max(stage, wl_m) AS peak_stage,
    [count(*) FILTER (stage_rank = 0), count(*) FILTER (stage_rank = 1), count(*) FILTER (stage_rank = 2),
     count(*) FILTER (stage_rank = 3), count(*) FILTER (stage_rank = 4)] AS days_by_stage
FROM (SELECT *, max(wl_m) OVER (PARTITION BY watershed_id, year(date)) AS crest FROM observed_flood_stages)
GROUP BY 1, 2
