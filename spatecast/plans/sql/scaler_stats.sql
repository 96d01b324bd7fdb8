-- uses: model_values
SELECT watershed_id, feature AS column_name, count(*) AS train_rows, avg(x) AS center,
    if(stddev_pop(x) < 1e-9, 1, stddev_pop(x)) AS "scale"
FROM (
    SELECT watershed_id, split, feature, x FROM model_values
    UNION ALL
    SELECT watershed_id, split, 'wl_m', wl_m FROM model_rows
)
WHERE split = 'train'
GROUP BY ALL
