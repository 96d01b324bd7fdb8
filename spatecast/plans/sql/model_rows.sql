-- The complete feature rows, each with its features as one list.
-- uses: daily_features
WITH listed AS (
    SELECT watershed_id, date, wl_m, precip_mm,
        list_value(*COLUMNS(* EXCLUDE (watershed_id, date, wl_m, precip_mm))) AS features
    FROM daily_features
)
SELECT *, row_number() OVER (PARTITION BY watershed_id ORDER BY date) - 1 AS row_pos,
    if(row_number() OVER (PARTITION BY watershed_id ORDER BY date DESC)
        <= ceil(count(*) OVER (PARTITION BY watershed_id) / 5), 'test', 'train') AS split
FROM listed
WHERE list_count(features) = 33
