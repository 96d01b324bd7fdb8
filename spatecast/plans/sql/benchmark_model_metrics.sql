-- uses: model_rows
WITH tests AS (
    SELECT * FROM daily_features SEMI JOIN (FROM model_rows WHERE split = 'test') USING (watershed_id, date)
), usual AS (
    SELECT watershed_id, month(date) AS "month", avg(wl_m) AS guess FROM model_rows WHERE split = 'train' GROUP BY ALL
), guesses AS (
    SELECT watershed_id, 'persistence' AS algorithm, wl_m, wl_lag_1 AS guess FROM tests
    UNION ALL
    SELECT watershed_id, 'weekly_mean', wl_m, wl_mean_previous_7d FROM tests
    UNION ALL
    SELECT watershed_id, 'month_mean', wl_m, guess FROM tests JOIN usual USING (watershed_id, "month")
), sums AS (
    SELECT watershed_id, algorithm, count(*) AS test_rows, avg(abs(guess - wl_m)) AS mae_m,
        sum((guess - wl_m) ** 2) AS e, sum((wl_m - mean_level) ** 2) AS v
    FROM (SELECT *, avg(wl_m) OVER (PARTITION BY watershed_id, algorithm) AS mean_level FROM guesses)
    GROUP BY ALL
)
SELECT watershed_id, algorithm, test_rows, mae_m, sqrt(e / test_rows) AS rmse_m,
    if(v < 1e-12, (e < 1e-12)::DOUBLE, 1 - e / v) AS r2, if(v < 1e-12, NULL, 1 - e / v) AS nse
FROM sums
