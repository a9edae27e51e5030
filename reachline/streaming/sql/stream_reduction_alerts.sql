-- uses: area_events, area_episodes
SELECT area AS delivery_area_id, episode_start, episode_end, min_radius
FROM area_episodes
WHERE coalesce(episode_end, (SELECT max(started) FROM area_events))
          > episode_start + INTERVAL 120 MINUTE
