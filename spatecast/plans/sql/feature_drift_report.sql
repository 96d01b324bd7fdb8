-- uses: model_values
WITH cells AS MATERIALIZED (
    SELECT watershed_id, make_date(year(date), 1, 1) AS period, feature AS column_name, x FROM model_values
    UNION ALL
    SELECT watershed_id, make_date(year(date), 1, 1), 'wl_m', wl_m FROM model_rows
), periods AS (
    SELECT watershed_id, period, column_name, count(*) AS row_count, avg(x) AS mean, stddev_pop(x) AS deviation
    FROM cells
    GROUP BY ALL
), compared AS (
    SELECT p.*, count(x) AS earlier_rows, avg(x) AS center, stddev_pop(x) AS usual
    FROM periods p
    LEFT JOIN cells c ON c.watershed_id = p.watershed_id AND c.column_name = p.column_name AND c.period < p.period
    GROUP BY ALL
)
SELECT * EXCLUDE (usual), if(usual < 1e-9, 1, usual) AS "scale", (mean - center) / "scale" AS shift,
    CASE WHEN least(row_count, earlier_rows) >= 300 THEN abs(mean - center) > usual + 1e-9
        OR deviation > 2 * usual + 1e-9 OR usual > 2 * deviation + 1e-9 END AS is_drifted
FROM compared
