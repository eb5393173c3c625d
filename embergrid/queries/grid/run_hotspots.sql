-- The hotspots that a run is about.
-- uses: parsed_feed
SELECT typed.* FROM parsed_feed WHERE reason IS NULL
