-- uses: gauge_typed_readings
WITH calendar AS (
    SELECT watershed_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM gauge_typed_readings
    GROUP BY watershed_id
)
SELECT watershed_id, date, avg(wl_m) AS wl_m, coalesce(sum(r.precip_mm), 0) AS precip_mm,
    count(r.precip_mm) = 0 AS precip_was_filled, count(r.date) AS reading_count
FROM calendar LEFT JOIN gauge_typed_readings r USING (watershed_id, date)
GROUP BY watershed_id, date
