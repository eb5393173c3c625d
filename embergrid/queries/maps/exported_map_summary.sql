-- uses: map_features_load=exported_features, map_summary
SELECT * FROM map_summary
