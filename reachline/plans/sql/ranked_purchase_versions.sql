SELECT *, row_number() OVER (
           PARTITION BY purchase_id
           ORDER BY loaded_at DESC, time_received DESC NULLS LAST, time_delivered DESC NULLS LAST,
                    end_amount_with_vat_eur DESC NULLS LAST,
                    dropoff_distance_straight_line_metres DESC NULLS LAST,
                    delivery_area_id DESC NULLS LAST
       ) AS version_rank
FROM purchases
WHERE purchase_id IS NOT NULL
