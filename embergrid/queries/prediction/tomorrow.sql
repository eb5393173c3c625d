-- uses: run_hotspots
SELECT max(date) AS date, (max(date)::date + 1)::varchar AS target_date FROM run_hotspots
