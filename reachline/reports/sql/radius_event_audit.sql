-- uses: area_events, area_runs
SELECT e.area AS delivery_area_id, started AS event_started_timestamp,
       ended AS event_ended_timestamp, e.radius AS delivery_radius_meters,
       (e.radius <> previous_radius) IS TRUE AS is_change,
       dense_rank() OVER (PARTITION BY e.area ORDER BY run_start) - 1 AS interval_ordinal,
       run_start AS interval_start, run_end AS interval_end, run_minutes AS interval_minutes,
       (run_minutes > 1440) IS TRUE AS sets_default, default_radius AS default_delivery_radius,
       (e.radius < default_radius)::INT AS is_radius_reduction
FROM area_events AS e ASOF JOIN area_runs AS r ON e.area = r.area AND started >= run_start
