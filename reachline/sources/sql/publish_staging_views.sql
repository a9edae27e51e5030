WITH counted AS (
    SELECT 'stg_radius_log' AS view_name, count(*) AS row_count,
           ['delivery_area_id', 'delivery_radius_meters', 'event_started_timestamp'] AS names,
           [count(delivery_area_id), count(delivery_radius_meters),
            count(event_started_timestamp)] AS filled
    FROM radius_log
    UNION ALL
    SELECT 'stg_purchases', count(*),
           ['purchase_id', 'time_received', 'time_delivered', 'end_amount_with_vat_eur',
            'dropoff_distance_straight_line_metres', 'delivery_area_id'],
           [count(purchase_id), count(time_received), count(time_delivered),
            count(end_amount_with_vat_eur), count(dropoff_distance_straight_line_metres),
            count(delivery_area_id)]
    FROM purchases
    UNION ALL
    SELECT 'stg_hourly_periods', count(*), ['period_start', 'period_end'],
           [count(period_start), count(period_end)]
    FROM hourly_periods
)
SELECT view_name, unnest(names) AS column_name,
       generate_subscripts(names, 1)::INT AS column_position,
       row_count, row_count - unnest(filled) AS null_count
FROM counted
