-- uses: climate_annual_summary
SELECT watershed_id, list("year" ORDER BY "year") AS "years",
    list(annual_precip_mm ORDER BY "year") AS annual_precip_mm,
    list(avg_tmean_c ORDER BY "year") AS avg_tmean_c
FROM climate_annual_summary
WHERE "year" BETWEEN 2026 AND 2100
GROUP BY watershed_id
