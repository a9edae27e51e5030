-- uses: sales_with_radius
SELECT purchase_id, area AS delivery_area_id, received AS time_received,
       radius AS delivery_radius_meters, distance - radius AS excess_meters
FROM sales_with_radius
WHERE distance > radius
