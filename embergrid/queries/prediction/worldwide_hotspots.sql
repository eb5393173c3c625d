-- uses: parsed_feed
SELECT typed.*
FROM parsed_feed
WHERE coalesce(reason, 'outside_box') = 'outside_box' AND abs(typed.longitude) <= 180 AND abs(typed.latitude) <= 90
