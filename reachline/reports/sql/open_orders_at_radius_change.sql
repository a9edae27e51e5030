-- uses: area_events, sales
SELECT e.area AS delivery_area_id, started AS changed_at,
       previous_radius AS old_radius, radius AS new_radius,
       count(*) FILTER (started < delivered) AS open_orders,
       count(*) FILTER (received > started - INTERVAL 1 HOUR) AS recent_orders
FROM area_events AS e LEFT JOIN sales AS s ON s.area = e.area AND received <= started
WHERE radius <> previous_radius
GROUP BY ALL
