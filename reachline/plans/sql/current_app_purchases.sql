SELECT DISTINCT ON (purchase_id) * EXCLUDE (loaded_at)
FROM app_purchases
WHERE purchase_id IS NOT NULL
ORDER BY loaded_at DESC, delivery_area_id DESC NULLS LAST, time_received DESC NULLS LAST,
         time_delivered DESC NULLS LAST, end_amount_with_vat_eur DESC NULLS LAST,
         order_note DESC NULLS LAST
