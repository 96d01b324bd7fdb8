-- uses: upload_header_check
WITH headers AS (
    SELECT upload_id, watershed_id, status, list_transform(fields, lambda name: lower(unpadded(name))) AS names
    FROM upload_header_check JOIN upload_lines USING (upload_kind, upload_id)
    WHERE upload_kind = 'gauge' AND line_no = 1 AND status IN ('named', 'positional')
), texts AS (
    SELECT upload_id, watershed_id,
        fields[if(status = 'named', list_position(names, 'date'), 1)] AS day_text,
        fields[if(status = 'named', list_position(names, 'daily_water_level_m'), 2)] AS level_text,
        fields[if(status = 'named', list_position(names, 'precip_mm'), 3)] AS rain_text
    FROM headers JOIN upload_lines USING (upload_id)
    WHERE upload_kind = 'gauge' AND line_no > 1
), typed AS (
    SELECT upload_id, watershed_id, readable_date(day_text) AS date, readable_number(level_text) AS wl,
        readable_number(rain_text) AS rain
    FROM texts
), calendar AS (
    SELECT upload_id, watershed_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM typed
    GROUP BY upload_id, watershed_id
)
SELECT upload_id, watershed_id, date, avg(wl) AS wl_m, coalesce(sum(rain), 0) AS precip_mm,
    count(rain) = 0 AS precip_was_filled, count(typed.date) AS reading_count
FROM calendar LEFT JOIN typed USING (upload_id, watershed_id, date)
GROUP BY upload_id, watershed_id, date
