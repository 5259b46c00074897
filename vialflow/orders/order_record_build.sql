WITH seasonal AS (
    SELECT e.*, base_qty - (base_qty % 10 + 10) % 10 AS rounded_qty, coalesce(f.factor, 1.0) AS factor,
        trunc(rounded_qty * coalesce(f.factor, 1.0))::BIGINT AS order_qty
    FROM order_entries e
    LEFT JOIN seasonal_factors f ON f.medicine_name = e.medicine_name AND f.month_no = month(e.order_date)
), sources AS (
    SELECT medicine_name, expiry_date, 'B-' || batch_no AS batch_number, entry_id AS source_entry_id
    FROM order_entries
    WHERE batch_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY medicine_name, expiry_date ORDER BY entry_id) = 1
)
SELECT entry_id, medicine_id, 'O-' || order_no AS order_id, medicine_name, description, batch_number,
    order_date, order_qty, stage,
    CASE stage WHEN 'RMS' THEN rms_loc WHEN 'Man' THEN manufacturer_loc
        WHEN 'Dis' THEN distributor_loc WHEN 'Ret' THEN retailer_loc END AS stage_location,
    if(stage = 'RMS', DATE '2024-12-31' - order_date, stage_days)::INT AS days_in_stage,
    expiry_date,
    if(stage = 'RMS', NULL, expiry_date - DATE '2024-12-31')::INT AS days_to_expiry,
    retailer_loc, distributor_loc, manufacturer_loc, rms_loc,
    if(stage = 'Dis', counted_stock, 0) AS distributor_stock,
    CASE WHEN stage IS DISTINCT FROM 'Dis' THEN NULL
        WHEN counted_stock + order_qty < 100000 THEN 'Understock'
        WHEN counted_stock + order_qty <= 300000 THEN 'Optimal'
        WHEN counted_stock + order_qty > 300000 THEN 'Overstock' END AS stock_status,
    if(stage = 'Ret', sold_qty, NULL) AS sales_qty,
    sale_date
FROM seasonal
LEFT JOIN medicines USING (medicine_name)
LEFT JOIN sources USING (medicine_name, expiry_date)
