-- uses: hotspots_clean
SELECT source_api, latitude, longitude, timestamp, frp, bright_ti4, confidence,
    min(landed_at) OVER detection AS first_landed_at, landed_at AS last_landed_at
FROM hotspots_clean
WINDOW detection AS (PARTITION BY source_api, latitude, longitude, timestamp)
QUALIFY row_number() OVER (detection ORDER BY landed_at DESC, frp DESC, bright_ti4 DESC, confidence DESC) = 1
