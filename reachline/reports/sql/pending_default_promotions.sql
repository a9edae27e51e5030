-- uses: runs_by_scope
SELECT area AS delivery_area_id, radius AS delivery_radius_meters,
       default_radius AS default_delivery_radius, run_start AS held_since,
       date_diff('minute', run_start, TIMESTAMP '2024-04-01') AS held_minutes,
       CASE WHEN held_minutes > 1440 THEN 'due' WHEN held_minutes >= 1200 THEN 'near'
            ELSE 'early' END AS status
FROM runs_by_scope
WHERE scope = 'happened by April' AND run_end IS NULL AND radius IS DISTINCT FROM default_radius
