-- uses: sales
SELECT area AS delivery_area_id, candidate_radius,
       count(*) FILTER (distance > candidate_radius) AS purchases_beyond,
       coalesce(sum(cents) FILTER (distance > candidate_radius), 0) / 100 AS revenue_beyond,
       purchases_beyond / count(*) AS purchase_share
FROM (SELECT *, unnest(generate_series(500, 8000, 500))::INT AS candidate_radius FROM sales)
WHERE area IS NOT NULL AND distance >= 0
GROUP BY area, candidate_radius
