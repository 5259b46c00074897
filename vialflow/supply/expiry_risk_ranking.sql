WITH scored AS (
    SELECT *, distributor_stock / greatest(days_to_expiry, 1) AS score
    FROM drug_orders
    WHERE stage = 'Dis' AND distributor_stock > 0 AND distributor_loc IS NOT NULL AND days_to_expiry >= 0
)
SELECT distributor_loc,
    row_number() OVER (PARTITION BY distributor_loc ORDER BY score DESC, row_id)::INT AS risk_rank,
    row_id, medicine_name, batch_number, distributor_stock, days_to_expiry, score AS expiry_risk_score
FROM scored
QUALIFY risk_rank <= 20
