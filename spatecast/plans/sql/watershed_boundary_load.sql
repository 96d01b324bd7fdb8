-- uses: geojson_features, shapefile_features
SELECT watershed_id, feature_no, 'geojson' AS file_kind, geom_type, rings FROM geojson_features
UNION ALL
SELECT watershed_id, row_number() OVER (PARTITION BY watershed_id ORDER BY file_kind DESC, feature_no)::INT, file_kind,
    geom_type, rings
FROM shapefile_features
WHERE watershed_id NOT IN (SELECT watershed_id FROM boundary_files WHERE file_kind = 'geojson')
