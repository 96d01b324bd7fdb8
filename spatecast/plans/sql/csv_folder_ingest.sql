-- uses: gauge_upload_ingest, climate_upload_ingest
SELECT 'gauge' AS upload_kind, upload_id, watershed_id, NULL AS climate_period, date, wl_m, precip_mm, NULL AS tmean_c,
    precip_was_filled, reading_count
FROM gauge_upload_ingest
UNION ALL
SELECT 'climate', upload_id, watershed_id, climate_period, date, NULL, precip_mm_day, tmean_c, NULL, NULL
FROM climate_upload_ingest
