SELECT *, product(1 - recovered / at_risk) OVER (PARTITION BY state ORDER BY duration_hours)
    AS survival
FROM (
    SELECT state, duration_hours,
           (sum(count(*)) OVER (PARTITION BY state ORDER BY duration_hours DESC))::BIGINT
               AS at_risk,
           count(*) FILTER (spells.recovered) AS recovered,
           count(*) FILTER (NOT spells.recovered) AS censored
    FROM spells
    GROUP BY state, duration_hours
)
