-- uses: model_values
SELECT watershed_id, feature, count(*) AS train_rows,
    CASE WHEN stddev_pop(x) >= 1e-9 AND stddev_pop(wl_m) >= 1e-9 THEN corr(x, wl_m) END AS correlation
FROM model_values
WHERE split = 'train'
GROUP BY ALL
