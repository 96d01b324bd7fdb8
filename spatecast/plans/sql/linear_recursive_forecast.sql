-- uses: linear_scenario_forecast
SELECT * EXCLUDE (scenario) FROM linear_scenario_forecast WHERE scenario = 'baseline'
