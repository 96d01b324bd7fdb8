-- The points of every response that is valid JSON, with their two lists where those are lists.
WITH documents AS (
    SELECT DISTINCT response_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS document FROM weather_responses
), listed AS (
    SELECT response_id,
        CASE json_type(document) WHEN 'ARRAY' THEN document -> '$[*]' WHEN 'OBJECT' THEN [document] END AS points
    FROM documents
)
SELECT response_id, point_id,
    CASE WHEN json_type(point, '$.daily.time') = 'ARRAY' THEN point ->> '$.daily.time[*]' END AS times,
    CASE WHEN json_type(point, '$.daily.precipitation_sum') = 'ARRAY'
        THEN point ->> '$.daily.precipitation_sum[*]' END AS rains
FROM (SELECT response_id, unnest(points) AS point, generate_subscripts(points, 1)::INT AS point_id FROM listed)
