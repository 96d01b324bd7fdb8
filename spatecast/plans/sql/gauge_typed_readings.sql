-- uses: gauge_lines
SELECT watershed_id, date, wl_m, precip_mm FROM gauge_lines WHERE date IS NOT NULL
