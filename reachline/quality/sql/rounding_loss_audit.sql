-- uses: area_episodes
SELECT area AS delivery_area_id, count(*) AS episode_count,
       count(*) FILTER (rounded = 0) AS vanished_count, sum(micros) / 3.6e9 AS true_hours,
       coalesce(sum(micros) FILTER (rounded = 0), 0) / 3.6e9 AS vanished_hours,
       sum(rounded)::BIGINT AS rounded_hours
FROM (
    SELECT area, epoch_us(episode_end) - epoch_us(episode_start) AS micros,
           date_diff('hour', episode_start + INTERVAL 30 MINUTE, episode_end + INTERVAL 30 MINUTE)
               AS rounded
    FROM area_episodes
    WHERE episode_end IS NOT NULL
)
GROUP BY area
