-- uses: corrected_area_hours
SELECT md5(h.period_start || '-' || coalesce(now.area, '_dbt_utils_surrogate_key_null_'))
           AS delivery_area_per_hour_id,
       h.period_start, now.area AS delivery_area_id, now.default_delivery_radius,
       coalesce(now.cents, 0) / 100 AS revenue, coalesce(now.sold, 0) AS purchase_count,
       coalesce(now.micros, 0) / 3.6e9 AS reduction_duration, now.reductions AS reduction_count,
       (now.cents - was.cents) / 100 AS revenue_wow_variation,
       now.sold - was.sold AS purchase_count_wow_variation,
       (now.micros - was.micros) / 3.6e9 AS reduction_duration_wow_variation,
       now.reductions - was.reductions AS reduction_count_wow_variation
FROM hourly_periods AS h
LEFT JOIN corrected_area_hours AS now ON now.period_start = h.period_start
LEFT JOIN corrected_area_hours AS was
    ON was.area = now.area AND was.period_start = now.period_start - INTERVAL 1 WEEK
