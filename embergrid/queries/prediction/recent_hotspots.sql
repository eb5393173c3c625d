-- uses: hotspots_clean
SELECT * FROM hotspots_clean WHERE source_api = 'THERM_K1_NRT' QUALIFY max(date::date) OVER () - date::date < 3
