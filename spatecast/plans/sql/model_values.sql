-- One row per model row and feature.
-- uses: model_rows, feature_names
SELECT *
FROM (
    SELECT watershed_id, date, split, wl_m, unnest(features) AS x, generate_subscripts(features, 1) AS place
    FROM model_rows
) JOIN feature_names USING (place)
