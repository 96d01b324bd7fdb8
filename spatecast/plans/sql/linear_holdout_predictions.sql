-- uses: ridge_models
SELECT watershed_id, date, wl_m, precip_mm,
    intercept + list_sum(list_transform(features, lambda x, i: weights[i] * (x - centers[i]) / scales[i]))
        AS predicted_wl_m
FROM model_rows JOIN ridge_models USING (watershed_id)
WHERE split = 'test' AND fitted_on = 'train'
