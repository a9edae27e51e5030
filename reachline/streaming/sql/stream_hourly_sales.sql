-- uses: sales
SELECT area AS delivery_area_id, date_trunc('hour', received) AS period_start,
       sum(cents) / 100 AS revenue, count(*) AS purchase_count
FROM sales
WHERE area IS NOT NULL AND received IS NOT NULL
GROUP BY ALL
