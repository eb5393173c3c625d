-- uses: placed_hotspots
SELECT latitude, longitude, timestamp, date, frp, bright_ti4, confidence, cell_id, region_id FROM placed_hotspots
