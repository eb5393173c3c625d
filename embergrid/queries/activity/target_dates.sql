-- uses: run_hotspots
SELECT date, lead(date) OVER (ORDER BY date) AS target_date
FROM (SELECT DISTINCT date FROM run_hotspots)
QUALIFY target_date IS NOT NULL
