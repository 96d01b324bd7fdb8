-- uses: observed_flood_stages
SELECT watershed_id, date AS last_observed, wl_m, stage, lag(date) OVER w AS previous_date,
    lag(stage) OVER w AS previous_stage,
    ['down', 'same', 'up'][2 + sign(stage_rank - lag(stage_rank) OVER w)] AS stage_move
FROM observed_flood_stages
WINDOW w AS (PARTITION BY watershed_id ORDER BY date)
QUALIFY date = max(date) OVER (PARTITION BY watershed_id)
