-- uses: linear_holdout_predictions
WITH sums AS (
    SELECT watershed_id, count(*) AS n, avg(abs(predicted_wl_m - wl_m)) AS mae, sum((predicted_wl_m - wl_m) ** 2) AS e,
        sum((wl_m - mean_level) ** 2) AS v
    FROM (SELECT *, avg(wl_m) OVER (PARTITION BY watershed_id) AS mean_level FROM linear_holdout_predictions)
    GROUP BY ALL
)
SELECT watershed_id, metric, score, coalesce(printf('%.2f', to_cents(score)) || unit, '') AS card_text
FROM sums, LATERAL (VALUES
    ('MAE', mae, ' m'), ('RMSE', sqrt(e / n), ' m'),
    ('R2', if(v < 1e-12, (e < 1e-12)::DOUBLE, 1 - e / v), ''), ('NSE', if(v < 1e-12, NULL, 1 - e / v), '')
) AS cards(metric, score, unit)
