-- uses: observed_days
SELECT watershed_id, date, wl_m, precip_mm,
    lag(precip_mm, 0) OVER w AS precip_lag_0,
    lag(precip_mm, 1) OVER w AS precip_lag_1,
    lag(precip_mm, 2) OVER w AS precip_lag_2,
    lag(precip_mm, 3) OVER w AS precip_lag_3,
    lag(precip_mm, 4) OVER w AS precip_lag_4,
    lag(precip_mm, 5) OVER w AS precip_lag_5,
    lag(precip_mm, 6) OVER w AS precip_lag_6,
    lag(precip_mm, 7) OVER w AS precip_lag_7,
    lag(precip_mm, 8) OVER w AS precip_lag_8,
    lag(precip_mm, 9) OVER w AS precip_lag_9,
    lag(precip_mm, 10) OVER w AS precip_lag_10,
    lag(precip_mm, 11) OVER w AS precip_lag_11,
    lag(precip_mm, 12) OVER w AS precip_lag_12,
    lag(precip_mm, 13) OVER w AS precip_lag_13,
    lag(precip_mm, 14) OVER w AS precip_lag_14,
    if(step >= 3, sum(precip_mm) OVER (w ROWS 2 PRECEDING), NULL) AS precip_sum_3d,
    if(step >= 7, sum(precip_mm) OVER (w ROWS 6 PRECEDING), NULL) AS precip_sum_7d,
    if(step >= 14, sum(precip_mm) OVER (w ROWS 13 PRECEDING), NULL) AS precip_sum_14d,
    if(step >= 30, sum(precip_mm) OVER (w ROWS 29 PRECEDING), NULL) AS precip_sum_30d,
    lag(wl_m, 1) OVER w AS wl_lag_1,
    lag(wl_m, 2) OVER w AS wl_lag_2,
    lag(wl_m, 3) OVER w AS wl_lag_3,
    lag(wl_m, 4) OVER w AS wl_lag_4,
    lag(wl_m, 5) OVER w AS wl_lag_5,
    lag(wl_m, 6) OVER w AS wl_lag_6,
    lag(wl_m, 7) OVER w AS wl_lag_7,
    if(step > 3, avg(wl_m) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), NULL) AS wl_mean_previous_3d,
    if(step > 7, avg(wl_m) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), NULL) AS wl_mean_previous_7d,
    if(step > 14, avg(wl_m) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING), NULL) AS wl_mean_previous_14d,
    wl_lag_1 - wl_lag_2 AS wl_change_1d,
    sin(2 * pi() * dayofyear(date) / 365.25) AS sin_doy,
    cos(2 * pi() * dayofyear(date) / 365.25) AS cos_doy,
    month(date)::INT AS "month"
FROM observed_days
WINDOW w AS (PARTITION BY watershed_id ORDER BY date)
