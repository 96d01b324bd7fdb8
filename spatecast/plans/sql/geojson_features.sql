WITH documents AS (
    SELECT file_id, watershed_id, try_cast(try(decode(file_bytes)) AS JSON) -> '$.features[*]' AS features
    FROM boundary_files
    WHERE file_kind = 'geojson'
), shapes AS (
    SELECT file_id, watershed_id, place, feature ->> '$.geometry.type' AS geom_type,
        feature -> '$.geometry.coordinates' AS coordinates,
        CASE geom_type WHEN 'Point' THEN [[try_cast(coordinates AS DOUBLE[])]]
            WHEN 'Polygon' THEN try_cast(coordinates AS DOUBLE[][][])
            WHEN 'MultiPolygon' THEN flatten(try_cast(coordinates AS DOUBLE[][][][])) END AS rings
    FROM (SELECT *, unnest(features) AS feature, generate_subscripts(features, 1) AS place FROM documents)
)
SELECT file_id, watershed_id, row_number() OVER (PARTITION BY file_id ORDER BY place)::INT AS feature_no, geom_type,
    list_transform(shapes.rings, lambda ring: list_transform(ring, lambda vertex: vertex[1:2])) AS rings
FROM shapes
WHERE len(list_filter(flatten(shapes.rings), lambda vertex: vertex[1] IS NULL OR vertex[2] IS NULL)) = 0
