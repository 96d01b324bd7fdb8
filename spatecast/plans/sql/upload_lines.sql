-- The non-empty lines of every uploaded file, numbered from 1 and split into fields.
WITH files AS (
    SELECT 'gauge' AS upload_kind, upload_id, csv_text FROM gauge_uploads
    UNION ALL
    SELECT 'climate', upload_id, csv_text FROM climate_uploads
), split AS (
    SELECT *, list_filter(
        string_split_regex(regexp_replace(csv_text, '^' || chr(65279), ''), '\r?\n'), lambda line: line != '') AS lines
    FROM files
)
SELECT upload_kind, upload_id, line_no, list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split)
