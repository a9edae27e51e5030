-- uses: area_runs
WITH trials AS (
    SELECT *, unnest([360, 720, 1440, 2880, 10080]) AS threshold_minutes FROM area_runs
), defaults AS (
    SELECT *, arg_max(radius, run_start) FILTER (run_minutes > threshold_minutes)
                  OVER (PARTITION BY threshold_minutes, area ORDER BY run_start) AS usual
    FROM trials
), steps AS (
    SELECT *, lag(usual) OVER (PARTITION BY threshold_minutes, area ORDER BY run_start) AS former
    FROM defaults
)
SELECT threshold_minutes, area AS delivery_area_id,
       count(*) FILTER (usual IS DISTINCT FROM former) AS default_changes,
       arg_max(usual, run_start) AS final_default,
       count(run_minutes) FILTER (radius < usual) AS reduced_runs,
       coalesce(sum(run_minutes) FILTER (radius < usual), 0)::BIGINT AS reduced_minutes
FROM steps
GROUP BY ALL
