-- uses: area_events
WITH changes AS (
    SELECT *, started - lag(started) OVER (PARTITION BY area ORDER BY started) AS pause
    FROM area_events
    WHERE radius <> previous_radius
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 120 SECOND)
                  OVER (PARTITION BY area ORDER BY started) AS burst
    FROM changes
)
SELECT area AS delivery_area_id, min(started) AS burst_start, max(started) AS burst_end,
       count(*) AS change_count, min(radius) AS min_radius, max(radius) AS max_radius
FROM numbered
GROUP BY area, burst
HAVING change_count >= 4
