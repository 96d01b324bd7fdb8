-- uses: model_rows
SELECT watershed_id, date,
    CASE WHEN split = 'test' THEN 'test'
        WHEN count(*) OVER w >= 40 AND row_number() OVER (w ORDER BY date DESC) <= 0.15 * count(*) OVER w
            THEN 'validation'
        ELSE 'fit' END AS "role"
FROM model_rows
WHERE row_pos >= 13
WINDOW w AS (PARTITION BY watershed_id, split)
