-- uses: area_episodes
WITH lengths AS (
    SELECT date_diff('minute', episode_start, coalesce(episode_end, TIMESTAMP '2024-04-01'))
               AS duration_minutes,
           (sum(count(*)) OVER (ORDER BY duration_minutes DESC))::BIGINT AS at_risk_count,
           count(episode_end) AS ended_count
    FROM area_episodes
    GROUP BY duration_minutes
)
SELECT *, product(1 - ended_count / at_risk_count) OVER (ORDER BY duration_minutes) AS survival
FROM lengths
WHERE ended_count > 0
