-- uses: area_episodes
WITH spans AS (
    SELECT area, episode_start, coalesce(episode_end, 'infinity') AS until FROM area_episodes
), instants AS (
    SELECT period_start, period_start AS instant FROM hourly_periods
    UNION
    SELECT period_start, episode_start
    FROM hourly_periods JOIN spans ON period_start = date_trunc('hour', episode_start)
), levels AS (
    SELECT period_start, instant, count(area) AS reduced
    FROM instants LEFT JOIN spans ON episode_start <= instant AND instant < until
    GROUP BY ALL
), touched AS (
    SELECT period_start, count(DISTINCT area) AS areas_touched
    FROM hourly_periods LEFT JOIN spans ON episode_start < period_end AND period_start < until
    GROUP BY ALL
)
SELECT period_start, arg_min(reduced, instant) AS reduced_at_start, max(reduced) AS peak_reduced,
       first(instant ORDER BY reduced DESC, instant) AS peak_at, areas_touched
FROM levels JOIN touched USING (period_start)
GROUP BY ALL
