WITH per_load AS (
    SELECT *, to_json(row(time_received, time_delivered, end_amount_with_vat_eur + 0.0,
                          dropoff_distance_straight_line_metres, delivery_area_id)) AS state
    FROM purchases
    WHERE purchase_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY purchase_id, loaded_at
        ORDER BY time_received DESC NULLS LAST, time_delivered DESC NULLS LAST,
                 end_amount_with_vat_eur DESC NULLS LAST,
                 dropoff_distance_straight_line_metres DESC NULLS LAST,
                 delivery_area_id DESC NULLS LAST
    ) = 1
), changed AS (
    FROM per_load
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY purchase_id ORDER BY loaded_at)
)
SELECT purchase_id, row_number() OVER loads AS version_number,
       loaded_at AS valid_from, lead(loaded_at) OVER loads AS valid_to,
       time_received, time_delivered, end_amount_with_vat_eur,
       dropoff_distance_straight_line_metres, delivery_area_id
FROM changed
WINDOW loads AS (PARTITION BY purchase_id ORDER BY loaded_at)
