-- uses: ordered_states
SELECT week_start, class AS severity_class,
    count(*) FILTER (s.severity_class = class) AS states, states / count(*) AS share
FROM ordered_states s, unnest(['Low', 'Moderate', 'High', 'Critical']) c(class)
GROUP BY week_start, class
