WITH cells AS (
    SELECT export_id, column_name, raw_value, trim(raw_value, ' ') AS text,
        regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS has_shape
    FROM order_exports UNPIVOT (raw_value FOR column_name IN (order_date, expiry_date))
)
SELECT export_id, column_name, raw_value, if(has_shape, 'no_such_date', 'bad_format') AS reason
FROM cells
WHERE text != '' AND NOT (has_shape AND text >= '0001' AND TRY_CAST(text AS DATE) IS NOT NULL)
