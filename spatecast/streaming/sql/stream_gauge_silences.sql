-- uses: gauge_lines
WITH deliveries AS (
    SELECT watershed_id, landed_at AS last_delivery, lead(landed_at) OVER w AS resumed_at,
        max(max(date)) OVER w AS last_observed
    FROM gauge_lines
    WHERE date IS NOT NULL AND wl_m IS NOT NULL AND landed_at <= TIMESTAMPTZ '2026-06-16 02:30:00+00'
    GROUP BY watershed_id, landed_at
    WINDOW w AS (PARTITION BY watershed_id ORDER BY landed_at)
)
SELECT watershed_id, last_delivery, resumed_at,
    (epoch_us(coalesce(resumed_at, TIMESTAMPTZ '2026-06-16 02:30:00+00')) - epoch_us(last_delivery)) / 3600e6
        AS silent_hours,
    last_observed
FROM deliveries
WHERE silent_hours > 192
