-- uses: gauge_lines
WITH landed AS (
    SELECT watershed_id, date, wl_m, precip_mm, timezone('America/New_York', landed_at)::DATE AS landed_on
    FROM gauge_lines
    WHERE date IS NOT NULL
)
SELECT watershed_id, date, (row_number() OVER w)::INT AS "version", valid_from, lead(valid_from) OVER w AS valid_to,
    avg(wl_m) AS wl_m, coalesce(sum(precip_mm), 0) AS precip_mm, count(*) AS reading_count
FROM (SELECT DISTINCT watershed_id, date, landed_on AS valid_from FROM landed) JOIN landed USING (watershed_id, date)
WHERE landed_on <= valid_from
GROUP BY watershed_id, date, valid_from
WINDOW w AS (PARTITION BY watershed_id, date ORDER BY valid_from)
