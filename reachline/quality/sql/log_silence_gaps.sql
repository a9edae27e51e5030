-- uses: area_events, sales
WITH gaps AS (
    SELECT area AS delivery_area_id, started AS gap_start,
           coalesce(ended, TIMESTAMP '2024-04-01') AS gap_end, ended IS NULL AS is_open
    FROM area_events
    WHERE gap_end > gap_start + INTERVAL 168 HOUR
)
SELECT gaps.*, count(purchase_id) AS purchase_count, coalesce(sum(cents), 0) / 100 AS revenue,
       count(*) FILTER (received >= gap_start + INTERVAL 1 MONTH) AS beyond_frontfill_count
FROM gaps
LEFT JOIN sales ON area = delivery_area_id AND gap_start <= received AND received < gap_end
GROUP BY ALL
