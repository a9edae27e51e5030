-- uses: ranked_purchase_versions
SELECT * EXCLUDE (version_rank) FROM ranked_purchase_versions WHERE version_rank = 1
