-- uses: ranked_purchase_versions, current_app_purchases
FROM current_app_purchases
UNION ALL
SELECT purchase_id, delivery_area_id, time_received, time_delivered,
       try_cast(end_amount_with_vat_eur AS DECIMAL(12, 2)), NULL
FROM ranked_purchase_versions ANTI JOIN current_app_purchases USING (purchase_id)
WHERE version_rank = 1
