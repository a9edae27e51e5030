-- uses: incremental_purchases
WITH differing AS (
    SELECT * EXCLUDE (loaded_at, version_rank) FROM ranked_purchase_versions WHERE version_rank = 1
    EXCEPT
    FROM incremental_purchases
)
SELECT now.purchase_id,
       CASE WHEN was.purchase_id IS NULL THEN 'missing' ELSE 'outdated' END AS drift,
       now.time_received::DATE AS backfill_date,
       (round(coalesce(now.end_amount_with_vat_eur, 0) * 100)
           - round(coalesce(was.end_amount_with_vat_eur, 0) * 100)) / 100 AS amount_gap
FROM differing AS now LEFT JOIN incremental_purchases AS was ON now.purchase_id = was.purchase_id
