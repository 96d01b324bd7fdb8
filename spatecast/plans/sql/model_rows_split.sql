-- uses: model_rows
SELECT watershed_id, date, row_pos, split, wl_m, precip_mm FROM model_rows
