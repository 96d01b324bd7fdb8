-- uses: upload_header_check
WITH texts AS (
    SELECT upload_id, line.fields[list_position(head.fields, 'date')] AS day_text,
        line.fields[list_position(head.fields, 'precip_mm_day')] AS rain_text,
        line.fields[list_position(head.fields, 'tmean_C')] AS warmth_text
    FROM upload_header_check
    JOIN upload_lines head USING (upload_kind, upload_id)
    JOIN upload_lines line USING (upload_kind, upload_id)
    WHERE upload_kind = 'climate' AND status = 'named' AND head.line_no = 1 AND line.line_no > 1
)
SELECT upload_id, watershed_id, climate_period, readable_date(day_text) AS date,
    avg(readable_number(rain_text)) AS precip_mm_day, avg(readable_number(warmth_text)) AS tmean_c
FROM texts JOIN climate_uploads USING (upload_id)
WHERE date IS NOT NULL
GROUP BY ALL
