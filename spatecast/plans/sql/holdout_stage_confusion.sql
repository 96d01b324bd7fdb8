-- uses: linear_holdout_predictions, stage_names
SELECT watershed_id, o.stage AS observed_stage, p.stage AS predicted_stage, count(*) AS day_count,
    count(*) / sum(count(*)) OVER (PARTITION BY watershed_id, o.stage) AS share_of_observed
FROM linear_holdout_predictions
JOIN watersheds USING (watershed_id)
JOIN stage_names o ON o.stage_rank = stage_rank_of(wl_m)
JOIN stage_names p ON p.stage_rank = stage_rank_of(predicted_wl_m)
GROUP BY watershed_id, o.stage, p.stage
