-- uses: sales_with_radius
SELECT purchase_id, area AS delivery_area_id, received AS time_received,
       radius AS delivery_radius_meters, default_radius AS default_delivery_radius,
       (radius < default_radius)::INT AS is_radius_reduction, distance > radius AS is_outside_radius
FROM sales_with_radius
