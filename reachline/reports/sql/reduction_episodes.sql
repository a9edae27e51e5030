-- uses: area_episodes
SELECT area AS delivery_area_id, episode_start, episode_end,
       (epoch_us(episode_end) - epoch_us(episode_start)) / 3.6e9 AS duration_hours,
       default_radius AS default_delivery_radius, min_radius, run_count
FROM area_episodes
