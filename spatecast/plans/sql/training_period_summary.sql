-- uses: sequence_roles
SELECT watershed_id, min(date) AS first_date, max(date) AS last_date, count(*) AS daily_rows,
    count(d.wl_m) AS observed_days,
    count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows,
    min(date) FILTER (split = 'train') AS train_start, max(date) FILTER (split = 'train') AS train_end,
    min(date) FILTER (split = 'test') AS test_start, max(date) FILTER (split = 'test') AS test_end,
    count(*) FILTER ("role" = 'fit') AS fit_sequences, count(*) FILTER ("role" = 'validation') AS validation_sequences
FROM gauge_daily_clean d
LEFT JOIN model_rows USING (watershed_id, date)
LEFT JOIN sequence_roles USING (watershed_id, date)
GROUP BY watershed_id
