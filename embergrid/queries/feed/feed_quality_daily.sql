-- uses: parsed_feed
SELECT source_api, landed_at::date::varchar AS landed_date,
    count(DISTINCT pull_id) AS pulls,
    count(*) AS raw_rows,
    count(delay) AS clean_rows,
    count(delay) FILTER (lacks_frp) AS missing_frp_rows,
    count(*) FILTER (delay > 24 * 60) AS late_rows,
    floor(max(delay))::bigint AS max_delay_minutes
FROM (
    SELECT *, CASE WHEN reason IS NULL THEN (epoch_us(landed_at) - epoch_us(typed.timestamp)) / 6e7 END AS delay
    FROM parsed_feed
)
GROUP BY ALL
