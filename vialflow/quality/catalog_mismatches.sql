SELECT row_id, o.medicine_name, o.medicine_id, m.medicine_id AS catalog_medicine_id,
    CASE WHEN o.medicine_name IS NULL THEN 'no_name'
        WHEN m.medicine_name IS NULL THEN 'unknown_name'
        WHEN o.medicine_id IS NULL OR o.medicine_id != m.medicine_id THEN 'wrong_id'
        WHEN o.description IS NULL OR o.description != m.description THEN 'wrong_description' END AS problem
FROM drug_orders o LEFT JOIN medicines m ON m.medicine_name = o.medicine_name
WHERE problem IS NOT NULL
