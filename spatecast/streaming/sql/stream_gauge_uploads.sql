-- uses: gauge_upload_ingest
SELECT watershed_id, date, wl_m, precip_mm, upload_id, count(*) OVER (PARTITION BY watershed_id, date) AS versions
FROM gauge_upload_ingest JOIN gauge_uploads USING (upload_id, watershed_id)
WHERE reading_count > 0
QUALIFY row_number() OVER (PARTITION BY watershed_id, date ORDER BY landed_at DESC, upload_id DESC) = 1
