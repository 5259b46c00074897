WITH sources AS (
    SELECT medicine_name, expiry_date, 'B-' || batch_no AS batch_number, entry_id AS source_entry_id
    FROM order_entries
    WHERE batch_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY medicine_name, expiry_date ORDER BY entry_id) = 1
)
SELECT entry_id, medicine_name, expiry_date, batch_number, source_entry_id
FROM order_entries LEFT JOIN sources USING (medicine_name, expiry_date)
