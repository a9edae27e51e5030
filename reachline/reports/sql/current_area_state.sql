-- uses: area_runs
SELECT now.area AS delivery_area_id, now.radius AS delivery_radius_meters,
       now.run_start AS held_since, now.last_event_at, was.radius AS previous_radius,
       now.default_radius AS default_delivery_radius,
       (now.radius < now.default_radius)::INT AS is_radius_reduction
FROM area_runs AS now
LEFT JOIN area_runs AS was ON was.area = now.area AND was.run_end = now.run_start
WHERE now.run_end IS NULL
