-- uses: area_runs
SELECT area, min(run_start) AS episode_start,
       CASE WHEN count(run_end) = count(*) THEN max(run_end) END AS episode_end,
       min(default_radius) AS default_radius, min(radius) AS min_radius, count(*) AS run_count
FROM (
    SELECT *, count(*) FILTER ((radius < default_radius) IS NOT TRUE)
                  OVER (PARTITION BY area ORDER BY run_start) AS normal_runs_so_far
    FROM area_runs
)
WHERE radius < default_radius
GROUP BY area, normal_runs_so_far
