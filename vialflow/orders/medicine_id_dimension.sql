SELECT 'M-' || (999 + row_number() OVER (ORDER BY min(entry_id))) AS medicine_id, medicine_name,
    min(entry_id) AS first_entry_id, count(*) AS entry_count
FROM order_entries
WHERE medicine_name IS NOT NULL
GROUP BY medicine_name
