-- Lists of levels run from the newest back.
-- uses: ridge_models
WITH RECURSIVE histories AS (
    SELECT watershed_id, date, list_reverse(
        list(wl_m) OVER (PARTITION BY watershed_id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)) AS levels
    FROM observed_days
), replay AS (
    SELECT watershed_id, row_pos AS next_pos, 0 AS lead_step, levels, levels[1] AS last_seen, wl_m
    FROM model_rows JOIN histories USING (watershed_id, date)
    WHERE split = 'test'
    UNION ALL
    SELECT r.watershed_id, next_pos + 1, lead_step + 1, list_prepend(intercept + list_sum(list_transform(
        features[1:19] || levels[1:7]
            || [list_avg(levels[1:3]), list_avg(levels[1:7]), list_avg(levels[1:14]), levels[1] - levels[2]]
            || features[31:33],
        lambda x, i: weights[i] * (x - centers[i]) / scales[i])), levels), last_seen, m.wl_m
    FROM replay r
    JOIN model_rows m ON m.watershed_id = r.watershed_id AND m.row_pos = next_pos
    JOIN ridge_models f ON f.watershed_id = r.watershed_id AND fitted_on = 'train'
    WHERE lead_step < 14
)
SELECT watershed_id, lead_step, count(*) AS forecasts, avg(abs(levels[1] - wl_m)) AS mae_m,
    sqrt(avg((levels[1] - wl_m) ** 2)) AS rmse_m, sqrt(avg((last_seen - wl_m) ** 2)) AS persistence_rmse_m
FROM replay
WHERE lead_step > 0
GROUP BY ALL
