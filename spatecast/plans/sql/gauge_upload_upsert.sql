-- uses: stream_gauge_uploads, stream_gauge_daily
SELECT watershed_id, date, wl_m, precip_mm, upload_id FROM stream_gauge_uploads
UNION ALL
SELECT watershed_id, date, wl_m, precip_mm, NULL
FROM stream_gauge_daily ANTI JOIN stream_gauge_uploads USING (watershed_id, date)
