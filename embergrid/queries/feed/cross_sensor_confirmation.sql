-- uses: hotspots_clean
WITH detections AS (
    SELECT DISTINCT source_api, latitude, longitude, timestamp, floor(latitude * 100) AS band FROM hotspots_clean
), nearby AS (
    SELECT * REPLACE (unnest([band - 1, band, band + 1]) AS band) FROM detections
), confirmed AS (
    SELECT a.source_api, a.latitude, a.longitude, a.timestamp, count(DISTINCT b.source_api) AS sources
    FROM detections a JOIN nearby b USING (band)
    WHERE a.source_api <> b.source_api AND abs(epoch(a.timestamp) - epoch(b.timestamp)) <= 3600
        AND 2 * 6371 * asin(sqrt(
            pow(sin(radians(a.latitude - b.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)
        )) <= 1
    GROUP BY ALL
)
SELECT source_api, latitude, longitude, timestamp, coalesce(sources, 0)::int AS confirming_sources
FROM detections NATURAL LEFT JOIN confirmed
