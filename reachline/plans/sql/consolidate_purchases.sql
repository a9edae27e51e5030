-- uses: ranked_purchase_versions, current_app_purchases
WITH candidates AS (
    SELECT * EXCLUDE (loaded_at, version_rank), 'oms' AS source_system
    FROM ranked_purchase_versions
    WHERE version_rank = 1
    UNION ALL
    SELECT purchase_id, time_received, time_delivered, end_amount_with_vat_eur::DOUBLE, NULL,
           delivery_area_id, 'app'
    FROM current_app_purchases
)
SELECT * REPLACE (
           nullif(translate(trim(delivery_area_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz'), '') AS delivery_area_id
       ),
       count(*) OVER (PARTITION BY purchase_id) = 2 AS in_both
FROM candidates
QUALIFY source_system = 'oms' OR NOT in_both
