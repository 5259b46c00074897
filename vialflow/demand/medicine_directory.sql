WITH names AS (
    SELECT DISTINCT medicine_name, regexp_replace(medicine_name, '[^\p{L}\p{N}]', '_', 'g') AS safe_name
    FROM drug_orders
    WHERE medicine_name IS NOT NULL
)
SELECT medicine_name, row_number() OVER (ORDER BY medicine_name) AS sort_position, safe_name,
    count(*) OVER (PARTITION BY safe_name) > 1 AS safe_name_shared
FROM names
