-- uses: upload_lines
WITH files AS (
    SELECT 'gauge' AS upload_kind, upload_id, watershed_id, csv_text FROM gauge_uploads
    UNION ALL
    SELECT 'climate', upload_id, watershed_id, csv_text FROM climate_uploads
), headers AS (
    SELECT upload_kind, upload_id, arg_min(fields, line_no) AS header, count(*) - 1 AS lines_after
    FROM upload_lines
    GROUP BY ALL
), judged AS (
    SELECT *, list_filter(['date', 'precip_mm_day', 'tmean_C'], lambda name: NOT list_contains(header, name)) AS absent
    FROM files LEFT JOIN headers USING (upload_kind, upload_id)
)
SELECT upload_kind, upload_id, watershed_id, coalesce(len(header), 0)::INT AS header_fields,
    coalesce(lines_after, 0) AS data_rows,
    CASE WHEN csv_text IS NULL THEN 'missing'
        WHEN header IS NULL THEN 'empty'
        WHEN upload_kind = 'climate' THEN if(len(absent) = 0, 'named', 'missing_columns')
        WHEN len(header) < 3 THEN 'too_few_columns'
        WHEN list_has_all(
            list_transform(header, lambda name: lower(unpadded(name))), ['date', 'daily_water_level_m', 'precip_mm'])
        THEN 'named' ELSE 'positional' END AS status,
    if(upload_kind = 'climate', absent, []) AS missing_names
FROM judged
