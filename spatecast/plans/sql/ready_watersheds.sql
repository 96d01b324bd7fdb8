-- uses: input_validation_report
SELECT watershed_id FROM input_validation_report WHERE status = 'ok'
