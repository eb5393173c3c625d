-- uses: ordered_states
SELECT * EXCLUDE (position)
FROM ordered_states
WHERE state IS NOT NULL
QUALIFY position = min(position) OVER (PARTITION BY week_start, state)
