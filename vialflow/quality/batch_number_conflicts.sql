WITH marked AS (
    SELECT medicine_name, expiry_date, batch_number,
        first(batch_number) OVER (PARTITION BY medicine_name, expiry_date ORDER BY row_id) AS first_number
    FROM drug_orders
    WHERE medicine_name IS NOT NULL AND expiry_date IS NOT NULL AND batch_number IS NOT NULL
)
SELECT medicine_name, expiry_date, first_number AS first_batch_number,
    count(DISTINCT batch_number) AS batch_numbers, count(*) AS order_count,
    count(*) FILTER (batch_number != first_number) AS deviating_orders
FROM marked
GROUP BY ALL
HAVING batch_numbers > 1
