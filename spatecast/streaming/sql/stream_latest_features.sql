-- uses: daily_features
SELECT * FROM daily_features QUALIFY date = max(date) OVER (PARTITION BY watershed_id)
