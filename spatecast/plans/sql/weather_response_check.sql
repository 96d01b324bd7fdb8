-- uses: response_points
WITH responses AS (
    SELECT response_id, watershed_id, endpoint, timezone('America/New_York', fetched_at)::DATE AS run_date,
        count(*) AS deliveries, coalesce(json_valid(payload), false) AS is_json
    FROM weather_responses
    GROUP BY ALL
), defects AS (
    SELECT response_id, count(*) AS found, bool_or(times IS NULL OR rains IS NULL) AS misshapen,
        bool_or(len(times) != len(rains)) AS unequal,
        bool_or(len(list_filter(times, lambda entry: readable_date(entry) IS NULL)) > 0) AS undated
    FROM response_points
    GROUP BY ALL
)
SELECT response_id, watershed_id, endpoint, run_date, deliveries,
    CASE WHEN NOT is_json THEN 'not_json' WHEN found IS NULL OR misshapen THEN 'bad_shape'
        WHEN unequal THEN 'unequal_lengths' WHEN undated THEN 'bad_date' ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN found::INT END AS points
FROM responses LEFT JOIN defects USING (response_id)
