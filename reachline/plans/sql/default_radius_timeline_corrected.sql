-- uses: area_runs
SELECT area AS delivery_area_id, default_radius AS default_delivery_radius,
       run_start AS event_started,
       coalesce(run_end, last_event_at + INTERVAL 1 MONTH) AS event_ended
FROM area_runs
