-- uses: chart_axis_extents
SELECT *, CASE WHEN stage_rank < 4 THEN printf('%.2f m - %s', to_cents(upper_m), stage) END AS line_label,
    CASE WHEN stage_rank < 4 THEN upper_m + 0.03 END AS label_height_m
FROM (
    SELECT watershed_id, stage_rank, stage, [y_min, "action", minor, moderate, major][stage_rank + 1] AS lower_m,
        ["action", minor, moderate, major, y_max][stage_rank + 1] AS upper_m
    FROM chart_axis_extents JOIN (SELECT watershed_id, stage_thresholds_m.* FROM watersheds) USING (watershed_id),
        stage_names
)
