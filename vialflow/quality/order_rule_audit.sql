WITH known AS (
    SELECT *, distributor_stock::HUGEINT + order_qty AS units
    FROM drug_orders
    WHERE stage IN ('RMS', 'Man', 'Dis', 'Ret')
)
SELECT row_id, 'unknown_stage' AS rule_name FROM drug_orders ANTI JOIN known USING (row_id)
UNION ALL
SELECT row_id, 'stage_location' FROM known
WHERE stage_location IS DISTINCT FROM CASE stage WHEN 'RMS' THEN rms_loc WHEN 'Man' THEN manufacturer_loc
    WHEN 'Dis' THEN distributor_loc WHEN 'Ret' THEN retailer_loc END
UNION ALL
SELECT row_id, 'days_in_stage' FROM known
WHERE stage = 'RMS' AND days_in_stage IS DISTINCT FROM DATE '2024-12-31' - order_date
UNION ALL
SELECT row_id, 'days_to_expiry' FROM known
WHERE days_to_expiry IS DISTINCT FROM if(stage = 'RMS', NULL, expiry_date - DATE '2024-12-31')
UNION ALL
SELECT row_id, 'stock_status' FROM known
WHERE stock_status IS DISTINCT FROM CASE WHEN stage != 'Dis' OR units IS NULL THEN NULL
    WHEN units < 100000 THEN 'Understock' WHEN units > 300000 THEN 'Overstock' ELSE 'Optimal' END
UNION ALL
SELECT row_id, 'stray_stock' FROM known WHERE stage != 'Dis' AND distributor_stock != 0
UNION ALL
SELECT row_id, 'stray_sales' FROM known WHERE stage != 'Ret' AND sales_qty IS NOT NULL
UNION ALL
SELECT row_id, 'sale_before_order' FROM known WHERE sale_date < order_date
UNION ALL
SELECT row_id, 'shelf_life' FROM known WHERE expiry_date - order_date NOT BETWEEN 180 AND 1095
