-- uses: watershed_boundary_load
SELECT watershed_id, feature_count, count(*) AS vertex_count, min(vertex[1]) AS min_x, min(vertex[2]) AS min_y,
    max(vertex[1]) AS max_x, max(vertex[2]) AS max_y
FROM (SELECT watershed_id, unnest(flatten(rings)) AS vertex FROM watershed_boundary_load)
JOIN (SELECT watershed_id, count(*) AS feature_count FROM watershed_boundary_load GROUP BY ALL) USING (watershed_id)
GROUP BY ALL
