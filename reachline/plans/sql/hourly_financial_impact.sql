-- uses: reduction_events, sales
WITH pairings AS (
    SELECT period_start, e.*, s.purchase_id, s.cents
    FROM hourly_periods
    LEFT JOIN reduction_events AS e
        ON event_started_timestamp < period_start + INTERVAL 30 MINUTE
       AND period_start + INTERVAL 30 MINUTE <= event_ended_timestamp
    LEFT JOIN sales AS s
        ON s.area = e.delivery_area_id AND period_start <= received AND received <= period_end
), totals AS (
    SELECT period_start, delivery_area_id AS area, default_delivery_radius,
           coalesce(sum(cents), 0)::BIGINT AS cents, count(purchase_id) AS sold,
           coalesce(sum(event_duration * is_radius_reduction), 0)::BIGINT AS duration,
           sum(is_radius_reduction)::BIGINT AS reductions
    FROM pairings
    GROUP BY ALL
)
SELECT md5(now.period_start || '-' || coalesce(now.area, '_dbt_utils_surrogate_key_null_'))
           AS delivery_area_per_hour_id,
       now.period_start, now.area AS delivery_area_id, now.default_delivery_radius,
       now.cents / 100 AS revenue, now.sold AS purchase_count,
       now.duration AS reduction_duration, now.reductions AS reduction_count,
       (now.cents - was.cents) / 100 AS revenue_wow_variation,
       now.sold - was.sold AS purchase_count_wow_variation,
       now.duration - was.duration AS reduction_duration_wow_variation,
       now.reductions - was.reductions AS reduction_count_wow_variation
FROM totals AS now
LEFT JOIN totals AS was
    ON was.area = now.area AND was.period_start = now.period_start - INTERVAL 1 WEEK
