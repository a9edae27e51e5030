-- uses: area_runs
SELECT area AS delivery_area_id,
       CASE sign(radius - default_radius) WHEN -1 THEN 'below' WHEN 0 THEN 'at' WHEN 1 THEN 'above'
            ELSE 'unknown' END AS run_state,
       count(*) AS run_count, avg(run_minutes) AS mean_minutes,
       quantile_cont(run_minutes, 0.5) AS median_minutes,
       quantile_cont(run_minutes, 0.9) AS p90_minutes, max(run_minutes) AS max_minutes
FROM area_runs
WHERE run_end IS NOT NULL
GROUP BY ALL
