SELECT watershed_id, climate_period, readable_date(reading_date) AS date,
    avg(readable_number(r.precip_mm_day)) AS precip_mm_day, avg(readable_number(r.tmean_c)) AS tmean_c,
    count(*) AS reading_count
FROM climate_readings r
WHERE date IS NOT NULL
GROUP BY ALL
