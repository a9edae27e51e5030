-- uses: ranked_purchase_versions
SELECT purchase_id, delivery_area_id AS area, time_received AS received,
       time_delivered AS delivered, dropoff_distance_straight_line_metres AS distance,
       coalesce(round(end_amount_with_vat_eur * 100), 0)::BIGINT AS cents
FROM ranked_purchase_versions
WHERE version_rank = 1
