-- uses: ordered_states
SELECT week_start, count(*) AS states, first(state ORDER BY position) AS top_state,
    first(severity_score ORDER BY position) AS top_score, coalesce(sum(hotspot_count), 0)::bigint AS hotspot_total,
    count(*) FILTER (severity_class = 'Critical') AS critical_count, avg(severity_score) AS avg_score
FROM ordered_states
GROUP BY ALL
