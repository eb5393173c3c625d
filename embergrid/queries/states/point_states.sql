-- The state of each position that a hotspot or forecast site has, tried against every side.
-- uses: hotspots_clean, point_metadata
WITH rings AS (
    SELECT state, list_filter(outline, lambda v: isfinite(v.lon) AND isfinite(v.lat)) AS ring FROM state_shapes
), sides AS (
    SELECT state, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM rings
), points AS (
    SELECT longitude, latitude FROM hotspots_clean UNION SELECT longitude, latitude FROM point_metadata
), inside AS (
    SELECT longitude, latitude, state
    FROM points JOIN sides ON latitude >= least(a.lat, b.lat) AND latitude < greatest(a.lat, b.lat)
    WHERE a.lon + (latitude - a.lat) * (b.lon - a.lon) / nullif(b.lat - a.lat, 0) > longitude
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT longitude, latitude, min(state) AS state FROM inside GROUP BY ALL
