-- uses: ranked_purchase_versions
FROM (
    SELECT purchase_id, unnest([
               CASE WHEN delivery_area_id IS NULL THEN 'missing_area'
                    WHEN NOT EXISTS (
                        FROM radius_log AS l WHERE l.delivery_area_id = p.delivery_area_id
                    ) THEN 'unknown_area' END,
               CASE WHEN time_received IS NULL THEN 'missing_time' END,
               CASE WHEN end_amount_with_vat_eur IS NULL THEN 'missing_amount'
                    WHEN end_amount_with_vat_eur < 0 THEN 'negative_amount' END,
               CASE WHEN dropoff_distance_straight_line_metres < 0 THEN 'negative_distance' END,
               CASE WHEN time_delivered < time_received THEN 'delivered_before_received' END
           ]) AS rule_name, delivery_area_id
    FROM ranked_purchase_versions AS p
    WHERE version_rank = 1
)
WHERE rule_name IS NOT NULL
