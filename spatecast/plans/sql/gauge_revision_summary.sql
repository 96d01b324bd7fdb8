-- uses: gauge_revision_history
WITH firsts AS (
    SELECT watershed_id, date, wl_m AS first_wl_m, valid_from AS first_known
    FROM gauge_revision_history
    WHERE wl_m IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY watershed_id, date ORDER BY valid_from) = 1
)
SELECT watershed_id, year(date)::INT AS "year", count(*) AS observed_days,
    count(*) FILTER (abs(wl_m - first_wl_m) > 1e-9) AS revised_days,
    count(*) FILTER (stage_rank_of(wl_m) > stage_rank_of(first_wl_m)) AS raised_days,
    count(*) FILTER (stage_rank_of(wl_m) < stage_rank_of(first_wl_m)) AS lowered_days,
    max(abs(wl_m - first_wl_m)) AS largest_revision_m, avg(first_known - date) AS mean_days_to_first_level,
    max(valid_from - date)::INT AS most_days_to_last_reading
FROM gauge_revision_history JOIN firsts USING (watershed_id, date) JOIN watersheds USING (watershed_id)
WHERE valid_to IS NULL
GROUP BY ALL
