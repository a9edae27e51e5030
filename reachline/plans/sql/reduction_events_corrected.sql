-- uses: area_events, area_runs
SELECT e.area AS delivery_area_id, default_radius AS default_delivery_radius,
       started AS event_started_timestamp,
       coalesce(ended, started + INTERVAL 1 MONTH) AS event_ended_timestamp,
       date_diff('minute', started, event_ended_timestamp) / 60 AS event_duration,
       (e.radius < default_radius)::INT AS is_radius_reduction,
       upper((ended IS NULL)::VARCHAR) AS is_frontfill
FROM area_events AS e ASOF JOIN area_runs AS r ON e.area = r.area AND e.started >= r.run_start
