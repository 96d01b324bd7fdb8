-- uses: observed_days, stage_names
SELECT watershed_id, date, wl_m, stage, stage_rank
FROM observed_days JOIN watersheds USING (watershed_id) JOIN stage_names ON stage_rank = stage_rank_of(wl_m)
