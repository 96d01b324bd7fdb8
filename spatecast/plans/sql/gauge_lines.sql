-- Every raw gauge line beside its typed values.
SELECT watershed_id, landed_at, gauge_readings AS stored, readable_date(reading_date) AS date,
    readable_number(daily_water_level_m) AS wl_m, readable_number(gauge_readings.precip_mm) AS precip_mm
FROM gauge_readings
