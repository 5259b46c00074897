SELECT entry_id,
    CASE stage WHEN 'RMS' THEN rms_loc WHEN 'Man' THEN manufacturer_loc
        WHEN 'Dis' THEN distributor_loc WHEN 'Ret' THEN retailer_loc END AS stage_location,
    if(stage = 'RMS', DATE '2024-12-31' - order_date, stage_days)::INT AS days_in_stage,
    if(stage = 'RMS', NULL, expiry_date - DATE '2024-12-31')::INT AS days_to_expiry,
    if(stage = 'Dis', counted_stock, 0) AS distributor_stock,
    if(stage = 'Ret', sold_qty, NULL) AS sales_qty,
    CASE WHEN order_date >= DATE '2024-12-31' THEN order_date
        WHEN sale_date > order_date THEN sale_date
        WHEN sale_date <= order_date THEN order_date + 1 END AS sale_date
FROM order_entries
