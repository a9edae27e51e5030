-- uses: area_runs, sales
SELECT s.*, r.radius, r.default_radius
FROM sales AS s
LEFT JOIN area_runs AS r
    ON s.area = r.area AND run_start <= received AND received < coalesce(run_end, 'infinity')
