-- uses: ridge_models
SELECT watershed_id, feature AS term, centers[place] AS center, scales[place] AS "scale", weights[place] AS weight
FROM ridge_models JOIN feature_names ON fitted_on = 'all'
UNION ALL
SELECT watershed_id, 'intercept', 0, 1, intercept FROM ridge_models WHERE fitted_on = 'all'
