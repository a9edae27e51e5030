-- uses: runs_by_scope
SELECT area AS delivery_area_id, run_start AS event_started, run_end AS event_ended,
       radius AS delivery_radius_meters, default_radius AS default_delivery_radius
FROM runs_by_scope
WHERE scope = 'known in mid March'
