-- uses: watershed_boundary_load
WITH points AS (
    SELECT watershed_id, generate_subscripts(forecast_points, 1)::INT AS point_id,
        unnest(forecast_points).lat AS lat, unnest(forecast_points).lon AS lon
    FROM watersheds
), polygons AS (
    FROM watershed_boundary_load WHERE geom_type IN ('Polygon', 'MultiPolygon')
), edges AS (
    SELECT watershed_id, feature_no, unnest(ring) AS a, unnest(ring[2:] || ring[1:1]) AS b
    FROM (SELECT watershed_id, feature_no, unnest(rings) AS ring FROM polygons)
), hits AS (
    SELECT DISTINCT watershed_id, point_id, true AS is_hit
    FROM points JOIN edges USING (watershed_id)
    GROUP BY watershed_id, point_id, feature_no
    HAVING count(*) FILTER (
            (a[2] > lat) != (b[2] > lat) AND lon < a[1] + (lat - a[2]) / (b[2] - a[2]) * (b[1] - a[1])) % 2 = 1
        OR bool_or((b[1] - a[1]) * (lat - a[2]) = (lon - a[1]) * (b[2] - a[2])
            AND (lon - a[1]) * (lon - b[1]) <= 0 AND (lat - a[2]) * (lat - b[2]) <= 0)
)
SELECT watershed_id, point_id, lat, lon,
    CASE WHEN lat + lon IS NOT NULL AND watershed_id IN (SELECT watershed_id FROM polygons)
        THEN is_hit IS NOT NULL END AS is_inside
FROM points LEFT JOIN hits USING (watershed_id, point_id)
