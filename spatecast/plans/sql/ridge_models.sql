-- Each watershed's ridge regression on its training rows and on all its rows, by Gauss-Jordan elimination.
-- uses: model_values
WITH RECURSIVE fitted AS (
    SELECT *, unnest(if(split = 'train', ['train', 'all'], ['all'])) AS fitted_on FROM model_values
), described AS (
    SELECT watershed_id, fitted_on, place, favg(x) AS center, if(stddev_pop(x) < 1e-9, 1, stddev_pop(x)) AS spread,
        favg(wl_m) AS intercept, list(x ORDER BY date) AS xs, list(wl_m ORDER BY date) AS levels
    FROM fitted
    GROUP BY ALL
), standardised AS MATERIALIZED (
    SELECT watershed_id, fitted_on, place, list_transform(xs, lambda x: (x - center) / spread) AS z,
        list_transform(levels, lambda y: y - intercept) AS centered_levels
    FROM described
), equations AS (
    SELECT watershed_id, fitted_on, a.place, list_append(
        list(list_dot_product(a.z, b.z) + (a.place = b.place)::INT ORDER BY b.place),
        any_value(list_dot_product(a.z, a.centered_levels))) AS equation
    FROM standardised a JOIN standardised b USING (watershed_id, fitted_on)
    GROUP BY watershed_id, fitted_on, a.place
), eliminated AS (
    SELECT watershed_id, fitted_on, 1 AS k, list(equation ORDER BY place) AS m FROM equations GROUP BY ALL
    UNION ALL
    SELECT watershed_id, fitted_on, k + 1, list_transform(m, lambda equation, i: list_transform(equation, lambda v, j:
        if(i = k, v / lead[k], v - equation[k] * lead[j] / lead[k])))
    FROM (SELECT *, m[k] AS lead FROM eliminated WHERE k <= 33)
)
SELECT watershed_id, fitted_on, intercept, centers, scales, list_transform(m, lambda equation: equation[34]) AS weights
FROM eliminated JOIN (
    SELECT watershed_id, fitted_on, min(intercept) AS intercept, list(center ORDER BY place) AS centers,
        list(spread ORDER BY place) AS scales
    FROM described
    GROUP BY ALL
) USING (watershed_id, fitted_on)
WHERE k = 34
