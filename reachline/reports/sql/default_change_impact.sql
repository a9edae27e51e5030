-- uses: default_radius_changes, sales
WITH known AS (
    SELECT min(time_received) AS first, coalesce(max(time_received), '0001-01-01') AS last
    FROM purchases
)
SELECT c.*, count(*) FILTER (received < valid_from) AS purchase_count_before,
       count(*) FILTER (received >= valid_from) AS purchase_count_after,
       coalesce(sum(cents) FILTER (received < valid_from), 0) / 100 AS revenue_before,
       coalesce(sum(cents) FILTER (received >= valid_from), 0) / 100 AS revenue_after,
       any_value(greatest(epoch_us(least(valid_from, (SELECT last FROM known)))
           - epoch_us(greatest(valid_from - INTERVAL 7 DAY, (SELECT first FROM known))), 0))
           / 3600e6 AS observed_hours_before,
       any_value(greatest(epoch_us(least(valid_from + INTERVAL 7 DAY, (SELECT last FROM known)))
           - epoch_us(greatest(valid_from, (SELECT first FROM known))), 0))
           / 3600e6 AS observed_hours_after,
       (valid_to < valid_from + INTERVAL 7 DAY) IS TRUE AS is_changed_again
FROM default_radius_changes AS c
LEFT JOIN sales
    ON area = delivery_area_id
   AND valid_from - INTERVAL 7 DAY <= received AND received < valid_from + INTERVAL 7 DAY
WHERE previous_default IS NOT NULL
GROUP BY ALL
