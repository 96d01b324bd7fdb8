-- uses: scaler_stats
SELECT v.watershed_id, date, split, list((x - f.center) / f.scale ORDER BY place) AS scaled_values,
    (wl_m - t.center) / t.scale AS scaled_wl
FROM model_values v
JOIN scaler_stats f ON f.watershed_id = v.watershed_id AND f.column_name = v.feature
JOIN scaler_stats t ON t.watershed_id = v.watershed_id AND t.column_name = 'wl_m'
GROUP BY ALL
