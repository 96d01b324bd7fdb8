-- uses: forecast_rain_inputs
SELECT watershed_id, 'baseline' AS scenario, date, forecast_day, precip_mm FROM forecast_rain_inputs
UNION ALL
SELECT watershed_id, column_prefix, date, forecast_day,
    CASE WHEN forecast_day IS NULL OR precip_mm IS NULL THEN precip_mm
        WHEN kind = 'multiply' THEN precip_mm * amount ELSE greatest(precip_mm - amount, 0) END
FROM forecast_rain_inputs JOIN rain_scenarios ON kind IN ('multiply', 'storage') AND column_prefix != 'baseline'
