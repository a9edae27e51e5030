-- uses: area_episodes, sales
WITH totals AS (
    SELECT area, episode_start, episode_end,
           count(*) FILTER (is_during) AS sold,
           coalesce(sum(cents) FILTER (is_during), 0) AS earned,
           count(*) FILTER (is_prior) AS prior_sold,
           coalesce(sum(cents) FILTER (is_prior), 0) AS prior_earned
    FROM (
        SELECT *, received + INTERVAL 1 WEEK AS week_later,
               episode_start <= received AND received < episode_end AS is_during,
               episode_start <= week_later AND week_later < episode_end AS is_prior
        FROM area_episodes LEFT JOIN sales USING (area)
        WHERE episode_end IS NOT NULL
    )
    GROUP BY ALL
)
SELECT area AS delivery_area_id, episode_start, episode_end,
       sold AS purchase_count, earned / 100 AS revenue,
       prior_sold AS prior_purchase_count, prior_earned / 100 AS prior_revenue,
       (earned - prior_earned) / 100 AS revenue_variation,
       EXISTS (
           FROM area_episodes AS other
           WHERE other.area = totals.area
             AND other.episode_start < totals.episode_end - INTERVAL 1 WEEK
             AND coalesce(other.episode_end, 'infinity') > totals.episode_start - INTERVAL 1 WEEK
       ) AS prior_was_reduced
FROM totals
