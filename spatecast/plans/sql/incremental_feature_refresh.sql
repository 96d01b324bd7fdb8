-- uses: daily_features
SELECT * FROM daily_features
