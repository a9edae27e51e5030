SELECT purchase_id, delivery_area_id, time_received, loaded_at,
       ((max(time_received) OVER earlier_loads)::DATE - 1)::TIMESTAMP AS cutoff
FROM purchases
WINDOW earlier_loads AS (
    ORDER BY loaded_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
QUALIFY time_received < cutoff
