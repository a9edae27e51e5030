-- uses: area_events
SELECT area AS delivery_area_id, started AS event_started_timestamp, ended AS event_ended_timestamp,
       date_trunc('hour', started + INTERVAL 30 MINUTE) AS rounded_start,
       date_trunc('hour', ended + INTERVAL 30 MINUTE) AS rounded_end,
       date_diff('hour', rounded_start, rounded_end) AS covered_hours
FROM area_events
