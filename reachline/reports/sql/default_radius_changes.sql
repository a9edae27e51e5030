-- uses: area_runs
WITH changes AS (
    SELECT *, lag(default_radius) OVER (PARTITION BY area ORDER BY run_start) AS previous_default
    FROM area_runs
    QUALIFY default_radius IS DISTINCT FROM previous_default
)
SELECT area AS delivery_area_id, run_start AS valid_from,
       lead(run_start) OVER (PARTITION BY area ORDER BY run_start) AS valid_to,
       default_radius AS default_delivery_radius, previous_default,
       default_radius - previous_default AS change_meters
FROM changes
