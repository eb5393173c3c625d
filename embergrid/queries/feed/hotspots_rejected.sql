-- uses: parsed_feed
SELECT pull_id, source_api, latitude, longitude, acq_date, acq_time, reason FROM parsed_feed WHERE reason IS NOT NULL
