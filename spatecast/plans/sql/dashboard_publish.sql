-- uses: watershed_selector_index, chart_stage_bands, chart_tick_calendar, forecast_wide_table, model_score_cards
-- uses: climate_monthly_envelope, climate_annual_series, watershed_boundary_load
WITH counted AS (
    SELECT watershed_id, slug || '_dashboard' AS document_name, 1::BIGINT AS status,
        (SELECT count(*) FROM chart_series WHERE watershed_id = w.watershed_id) AS series,
        (SELECT count(*) FROM chart_stage_bands WHERE watershed_id = w.watershed_id) AS stage_bands,
        (SELECT count(*) FROM chart_tick_calendar WHERE watershed_id = w.watershed_id) AS ticks,
        (SELECT count(*) FROM forecast_wide_table WHERE watershed_id = w.watershed_id) AS forecast_table,
        (SELECT count(*) FROM model_score_cards WHERE watershed_id = w.watershed_id) AS scores,
        (SELECT count(*) FROM climate_monthly_envelope WHERE watershed_id = w.watershed_id) AS climate_monthly,
        (SELECT count(*) FROM climate_annual_series WHERE watershed_id = w.watershed_id) AS climate_annual,
        (SELECT count(*) FROM watershed_boundary_load WHERE watershed_id = w.watershed_id) AS boundary
    FROM watershed_selector_index w
)
SELECT watershed_id, section, document_name, entries
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (watershed_id, document_name)) INTO NAME section VALUE entries)
