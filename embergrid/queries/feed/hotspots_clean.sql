-- uses: parsed_feed
SELECT pull_id, landed_at, source_api, typed.* FROM parsed_feed WHERE reason IS NULL
