-- uses: weather_point_rain
SELECT response_id, watershed_id, endpoint, run_date, date, avg(p.precip_mm) AS precip_mm,
    count(p.precip_mm) AS point_count
FROM weather_point_rain p JOIN weather_response_check USING (response_id, watershed_id, endpoint)
GROUP BY ALL
