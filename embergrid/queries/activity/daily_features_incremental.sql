-- uses: grid_extent=national_extent, daily_features
SELECT * FROM daily_features
