-- uses: area_runs
SELECT area AS delivery_area_id,
       row_number() OVER (PARTITION BY area ORDER BY run_start) - 1 AS interval_ordinal,
       radius AS delivery_radius_meters, run_start AS interval_start, run_end AS interval_end,
       run_minutes AS interval_minutes, event_count, default_radius AS default_delivery_radius
FROM area_runs
